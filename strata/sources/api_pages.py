"""Parse carrier API JSON responses into pages and flatten the pages into rows."""

from pyspark.sql import DataFrame

from strata.functions.sql import to_ddl, literal
from strata.operators.frames import aggregate, with_columns
from strata.sources.schemas import API_PAGE, LOADED_AT

PARCEL_ID_COLUMNS = ("vendor_shipment_id", "tracking_number")

# Spark's JSON parser accepts this non-standard syntax by default.
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_responses(listings: DataFrame) -> DataFrame:
    """Parse each listed ``.json`` file as a page and assign it an ``outcome``.

    The outcome is CORRUPT unless the file is exactly one JSON object matching the page schema,
    NO_DATA if it has no ``data`` array (e.g. an error body), and LANDED otherwise. Only LANDED
    rows have a ``page``; only rejected rows keep their ``content``.
    """
    # The parser stops after the first value and ignores trailing content. To detect that, wrap the
    # content in an array with a sentinel: it is a single document only if the sentinel is second.
    # The sentinel is the content's own hash, so the content cannot spoof it.
    sentinel = "md5(content)"
    wrapped_json = (
        f"""concat('{{"_documents":[', content, ',{{"_end":"', {sentinel}, '"}}]}}')"""
    )
    schema = f"_documents array<struct<{to_ddl(API_PAGE)}, _end string>>, _corrupt_record string"
    parsed = with_columns(
        listings.filter("endswith(file_path, '.json')"),
        parsed=f"from_json({wrapped_json}, {literal(schema)}, {STRICT_JSON_OPTIONS})",
    )
    is_valid_document = rf"""content RLIKE r'^[ \t\r\n]*+[{{]' AND parsed._corrupt_record IS NULL
        AND array_size(parsed._documents) = 2 AND get(parsed._documents, 1)._end = {sentinel}"""
    classified = with_columns(
        parsed,
        page="get(parsed._documents, 0)",
        outcome=f"""CASE WHEN ({is_valid_document}) IS NOT TRUE THEN 'CORRUPT'
            WHEN get(parsed._documents, 0).data IS NULL THEN 'NO_DATA' ELSE 'LANDED' END""",
    )
    return classified.selectExpr(
        "file_path",
        LOADED_AT,
        "outcome",
        "if(outcome = 'LANDED', struct(page.data, page.pagination), NULL) AS page",
        "if(outcome = 'LANDED', NULL, content) AS content",
    )


def to_bronze_pages(responses: DataFrame) -> DataFrame:
    """Convert LANDED responses to Bronze pages, with one ``fetch_id`` per folder and load."""
    return responses.filter("outcome = 'LANDED'").selectExpr(
        f"xxhash64(file_path, {LOADED_AT}) AS page_id",
        f"xxhash64(regexp_replace(file_path, '[^/]*$', ''), {LOADED_AT}) AS fetch_id",
        "page.*",
        LOADED_AT,
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome and, if LANDED, its entry and event counts and pagination."""
    sum_events = (
        "(total, entry) -> total + coalesce(array_size(entry.tracking_events), 0)"
    )
    return responses.selectExpr(
        "file_path",
        LOADED_AT,
        "outcome",
        "CAST(array_size(page.data) AS bigint) AS entry_count",
        f"aggregate(page.data, 0L, {sum_events}) AS event_count",
        "page.pagination.total_records",
        "page.pagination.offset AS page_offset",
    )


def _explode_entries(pages: DataFrame, *fields: str) -> DataFrame:
    """Explode only the given entry fields; exploding ``data`` would read all fields from storage."""
    field_arrays = ", ".join(f"data.{name}" for name in fields)
    return pages.selectExpr(
        f"inline(arrays_zip({field_arrays})) AS ({', '.join(fields)})", LOADED_AT
    )


def extract_parcel_entries(pages: DataFrame) -> DataFrame:
    """Return one row per page entry, with the parcel's status at the time of the response."""
    return _explode_entries(
        pages,
        *PARCEL_ID_COLUMNS,
        "carrier",
        "status",
        "estimated_delivery",
        "last_updated",
    )


def tracking_events(pages: DataFrame) -> DataFrame:
    """Return one row per tracking event in each entry, with its parcel IDs."""
    entries = _explode_entries(pages, *PARCEL_ID_COLUMNS, "tracking_events")
    events = entries.selectExpr("*", "explode(tracking_events) AS event")
    return events.selectExpr(
        *PARCEL_ID_COLUMNS,
        "event.event_id",
        "event.status",
        "event.timestamp AS event_timestamp",
        "event.location",
        LOADED_AT,
    )


def compute_page_stats(pages: DataFrame) -> DataFrame:
    """Reconcile the entries received in each paginated fetch with the total reported by the API.

    A page that was fetched twice has the same offset and counts once in ``entries_unique``.
    """
    page_sizes = pages.selectExpr(
        "fetch_id", "pagination.*", "coalesce(array_size(data), 0) AS entries"
    )
    offset_stats = aggregate(
        page_sizes,
        ["fetch_id", "offset"],
        pages="count(*)",
        empty="count_if(entries = 0)",
        received="sum(entries)",
        largest="max(entries)",
        announced="max(total_records)",
    )
    fetch_stats = aggregate(
        offset_stats,
        ["fetch_id"],
        page_count="sum(pages)",
        empty_pages="sum(empty)",
        entries_received="sum(received)",
        entries_unique="sum(if(offset IS NULL, 0, largest))",
        total_records="max(announced)",
    )
    return with_columns(
        fetch_stats,
        entries_missing="total_records - least(total_records, entries_unique)",
    )
