"""Running counts over streams: carrier scans per day, and rule violations per load."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strata.functions.sql import quote
from strata.functions.times import month_number, utc_date
from strata.lake import Lake
from strata.operators.frames import aggregate, with_columns
from strata.operators.joins import anti_join
from strata.operators.quality import find_invalid_rows, validate
from strata.plans import silver, silver_rules
from strata.plans.silver import SilverTable
from strata.sources.schemas import API_PAGES, LOADED_AT
from strata.storage.batches import Batch, BatchLog, read_parquet, write_parquet
from strata.storage.layout import Layout
from strata.storage.tables import VersionedTable
from strata.streaming.bronze import TriggerConfig, read_bronze, start

SCAN_GROUP = ("event_date", "status")
CHECK_GROUP = (LOADED_AT, "rule", "subject", "severity")


def get_scan_counts_table(lake: Lake) -> VersionedTable:
    """Return the table of distinct carrier scan counts per day and status."""
    columns = {"event_date": "date", "status": "string", "event_count": "bigint"}
    return lake.table("counts/scans", Layout(SCAN_GROUP), columns=columns)


def start_scan_counts_stream(
    lake: Lake, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Update the scan counts table from carrier API pages, handling duplicate and late scans.

    A duplicate can arrive months later, so no watermark could safely evict it from Spark's state.
    Seen scans are instead appended to storage, partitioned by month, and each micro-batch is
    deduplicated against only the months it contains.
    """
    seen_log = lake.log("counts/scans_seen")

    def process_batch(pages_df: DataFrame, batch_id: str) -> None:
        last_batch = seen_log.last()
        if _is_new_batch(batch_id, last_batch):
            last_batch = _append_new_scans(
                seen_log, last_batch, _extract_distinct_scans(pages_df), batch_id
            )
        increments_df = aggregate(
            seen_log.read(last_batch), SCAN_GROUP, event_count="count(*)"
        )
        merge_counts(get_scan_counts_table(lake), increments_df, batch_id)

    return start(lake, "scans", read_bronze(lake, API_PAGES, pace), process_batch, pace)


def _append_new_scans(
    seen_log: BatchLog, last_batch: Batch, scans_df: DataFrame, batch_id: str
) -> Batch:
    """Append unseen scans, recording each month's most recent batch in the ``latest`` metadata."""
    columns = dict(scans_df.dtypes)
    latest_by_month = last_batch.note.get("latest", {})
    if latest_by_month:
        months = [
            str(month) for (month,) in scans_df.select("month").distinct().collect()
        ]
        seen_df = read_parquet(
            seen_log.spark,
            _find_month_partitions(seen_log, last_batch, months),
            columns,
            seen_log.path,
        )
        scans_df = anti_join(scans_df, seen_df)
    staging_dir = seen_log.draft()
    batch_number = last_batch.number + 1
    metric_exprs = {"rows": "count(*)", "months": "collect_set(month)"}
    metrics = write_parquet(
        scans_df.hint("rebalance", "month"), staging_dir, ["month"], **metric_exprs
    )
    latest_by_month = latest_by_month | {
        str(month): batch_number for month in metrics["months"]
    }
    metadata = {
        "batch_id": batch_id,
        "columns": columns,
        "rows": metrics["rows"],
        "latest": latest_by_month,
    }
    return seen_log.publish(staging_dir, batch_number, **metadata)


def _find_month_partitions(
    seen_log: BatchLog, last_batch: Batch, months: Sequence[str]
) -> list[str]:
    """Return the partition paths for ``months`` by following ``latest`` back through the log."""
    get_latest_as_of = cache(
        lambda batch_number: seen_log.get(batch_number).note.get("latest", {})
    )
    paths = []
    for month in months:
        batch_number = last_batch.number + 1
        while batch_number := get_latest_as_of(batch_number - 1).get(month):
            paths.append(f"{seen_log.folder(batch_number)}/month={month}")
    return paths


def _extract_distinct_scans(pages_df: DataFrame) -> DataFrame:
    events_df = silver.TRACKING_EVENTS.clean(pages_df)
    date_expr = utc_date("event_timestamp")
    scans_df = events_df.filter(
        "event_id IS NOT NULL AND event_timestamp IS NOT NULL"
    ).selectExpr(
        f"{date_expr} AS event_date",
        "upper(status) AS status",
        "event_id",
        f"{month_number(date_expr)} AS month",
    )
    return scans_df.distinct()


def _get_violation_counts_table(lake: Lake, table: SilverTable) -> VersionedTable:
    columns = dict.fromkeys(CHECK_GROUP, "string") | {
        LOADED_AT: "timestamp",
        "rows_checked": "bigint",
        "violations": "bigint",
    }
    return lake.table(
        f"counts/{table.source.name}", Layout(CHECK_GROUP), columns=columns
    )


def read_check_results(lake: Lake, table: SilverTable) -> DataFrame:
    """Return the current result of each row-level rule of ``table``, per load."""
    counts_df = _get_violation_counts_table(lake, table).read()
    return with_columns(counts_df, status="if(violations = 0, 'PASS', 'FAIL')")


def start_quality_checks_stream(
    lake: Lake, table: SilverTable, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Validate every incoming row before deduplication, and quarantine invalid rows."""
    rules = silver_rules.ROW_RULES[table]
    quarantine = lake.log(f"quarantine/{table.source.name}")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if _is_new_batch(batch_id, quarantine.last()):
            quarantine.append(find_invalid_rows(batch_df, rules), batch_id=batch_id)
        results_df = validate(batch_df, rules, by=[LOADED_AT])
        increments_df = results_df.selectExpr(
            *CHECK_GROUP, "rows_checked", "actual AS violations"
        )
        merge_counts(_get_violation_counts_table(lake, table), increments_df, batch_id)

    cleaned_df = table.clean(read_bronze(lake, table.source, pace))
    return start(lake, f"checks-{table.source.name}", cleaned_df, process_batch, pace)


def merge_counts(
    counts_table: VersionedTable, increments_df: DataFrame, batch_id: str
) -> None:
    """Add a micro-batch's counts to the running totals by key, unless already applied.

    These tables grow with time rather than data volume, so they are overwritten in full.
    """
    if _is_new_batch(batch_id, counts_table.batch):
        keys = counts_table.layout.keys
        sum_exprs = {
            name: f"sum({quote(name)})"
            for name in increments_df.columns
            if name not in keys
        }
        totals_df = aggregate(
            counts_table.read().unionByName(increments_df), keys, **sum_exprs
        )
        counts_table.overwrite(totals_df, batch_id=batch_id)
        counts_table.tidy()


def _is_new_batch(batch_id: str, last_batch: Batch) -> bool:
    return batch_id != last_batch.note.get("batch_id")
