"""Audits that explain row differences between the Bronze, Silver and Gold layers."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from strata.functions.hashing import fingerprint
from strata.functions.sql import array_literal, literal, is_in, quote
from strata.functions.times import MICROS_PER_DAY
from strata.operators.cleaning import is_soft_deleted, keep_latest, drop_soft_deleted
from strata.operators.frames import aggregate, with_columns, union_all
from strata.operators.key_filter import candidates
from strata.operators.schemas import conform_to_schema, union_with_schema_evolution
from strata.operators.skew import skew_aware_lookup
from strata.plans.gold import DIMENSIONS, FACT_SALES, GoldTable
from strata.plans.silver import ORDERS, SilverTable
from strata.scratch import materialize
from strata.sources.database import SourceTable, is_new
from strata.sources.schemas import LOADED_AT, RAW_TABLES, RawTable
from strata.storage.layout import partition_path_expr
from strata.storage.tables import VersionedTable

KEY = ["table_no", "key"]
KEY_IN_LOAD = [*KEY, LOADED_AT]

# Sentinel for a null version, which sorts before every timestamp.
MIN_VERSION = f"{-(2**63)}L"


def duplicate_keys(raw: Mapping[SilverTable, DataFrame]) -> DataFrame:
    """Count and classify the duplicate keys in each flat Bronze table.

    Exact repeats are identical rows. A key conflicts if two of its rows share a version and load
    but differ in other columns. A row is late if an earlier load had a higher version of its key.
    Aggregation runs in stages, so no single task receives all the rows of a hot key.
    """
    names = [table.source.name for table in raw]
    hashed = union_all(
        _fingerprint_rows(index, *item) for index, item in enumerate(raw.items())
    )
    distinct = aggregate(hashed, hashed.columns, copies="count(*)")
    versions = materialize(
        aggregate(
            distinct,
            [*KEY_IN_LOAD, "version"],
            copies="sum(copies)",
            variants="count(*)",
        )
    )
    duplicates = materialize(_summarize_duplicate_keys(versions))
    late_loads = materialize(duplicates.selectExpr(*KEY, "inline(late_loads)"))
    late_versions = versions.join(late_loads, KEY_IN_LOAD).filter(
        "version < newest_before"
    )
    # The first two entries provide defaults for empty tables and tables without duplicate keys.
    metrics = [
        hashed.sparkSession.range(len(names), numPartitions=1).toDF("table_no"),
        versions.selectExpr("table_no", "1L AS key_rows"),
        duplicates.drop("key", "late_loads"),
        late_versions.selectExpr("table_no", "copies AS late"),
    ]
    stats = aggregate(
        reduce(union_with_schema_evolution, metrics),
        ["table_no"],
        duplicate_keys="count_if(key_rows > 1)",
        max_rows_per_key="coalesce(max(key_rows), 0)",
        exact_repeats="coalesce(sum(repeats), 0)",
        conflicting_keys="count_if(conflicting)",
        late_rows="coalesce(sum(late), 0)",
    )
    return stats.selectExpr(
        f"{array_literal(names)}[table_no] AS table_name", *stats.columns[1:]
    )


def _fingerprint_rows(
    table_index: int, table: SilverTable, raw_df: DataFrame
) -> DataFrame:
    """Clean a table's rows and project them to a common schema with a 128-bit value hash."""
    cleaned = table.clean(raw_df)
    value_types = {
        name: dtype for name, dtype in cleaned.dtypes if name not in table.required
    }
    parts = (f"CAST({quote(name)} AS string)" for name in table.keys)
    # Length-prefix each key part so that distinct keys never serialize to the same string.
    key = ", ".join(
        f"coalesce(concat(octet_length({part}), ':', {part}), '-')" for part in parts
    )
    version = f"unix_micros({table.version})" if table.version else "0L"
    return cleaned.selectExpr(
        f"{table_index} AS table_no",
        f"concat({key}) AS key",
        f"unix_micros({LOADED_AT}) AS {LOADED_AT}",
        f"coalesce({version}, {MIN_VERSION}) AS version",
        *(f"{fingerprint(value_types, seed)} AS values_{seed}" for seed in (1, 2)),
    )


def _summarize_duplicate_keys(versions: DataFrame) -> DataFrame:
    """Return each duplicate key with its counts and the loads containing late-arriving rows."""
    loads = aggregate(
        versions,
        KEY_IN_LOAD,
        copies="sum(copies)",
        variants="sum(variants)",
        conflicting="max(variants) > 1",
        oldest="min(version)",
        newest="max(version)",
    )
    load_window = f"PARTITION BY table_no, key ORDER BY {LOADED_AT}"
    prior_loads_window = (
        f"{load_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    load_history = with_columns(
        loads,
        newest_before=f"max(newest) OVER ({prior_loads_window})",
        comes_again=f"lead(true) OVER ({load_window})",
    )
    return aggregate(
        load_history.filter("copies > 1 OR comes_again OR newest_before IS NOT NULL"),
        KEY,
        key_rows="sum(copies)",
        repeats="sum(copies - variants)",
        conflicting="bool_or(conflicting)",
        late_loads=f"""collect_list(struct({LOADED_AT}, newest_before))
            FILTER (WHERE oldest < newest_before)""",
    )


def late_arrivals(
    read: Callable[[RawTable], DataFrame], config: Mapping[str, SourceTable]
) -> DataFrame:
    """Count the loaded rows that a strict watermark would have missed, per configured raw table.

    Counts are grouped by ``overlap_days``, the minimum lookback from the watermark, in whole days,
    needed to extract the rows. It is null for rows without a timestamp, which no lookback recovers.
    """
    load_key = ["table_name", LOADED_AT]
    versions = union_all(
        read(table).selectExpr(
            f"{literal(table.name)} AS table_name",
            LOADED_AT,
            f"{quote(config[table.name].incremental_column)} AS version",
        )
        for table in RAW_TABLES
        if table.name in config
    )
    watermark = f"""max(newest) OVER (PARTITION BY table_name ORDER BY {LOADED_AT}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    loads = with_columns(
        aggregate(versions, load_key, newest="max(version)"), watermark=watermark
    )
    incremental = versions.join(
        materialize(loads.filter("watermark IS NOT NULL")), load_key
    )
    missed = with_columns(
        incremental.filter("(version > watermark) IS NOT TRUE"),
        overlap_days=f"(unix_micros(watermark) - unix_micros(version)) DIV {MICROS_PER_DAY} + 1",
    )
    return aggregate(missed, ["table_name", "overlap_days"], missed_rows="count(*)")


def audit_overlap(
    table: SilverTable,
    source: SourceTable,
    watermark: datetime | None,
    new_row_filter: str,
    source_df: DataFrame,
    silver_df: DataFrame,
) -> DataFrame:
    """Return a one-row summary of the rows the overlap before ``watermark`` recovered or missed.

    ``new_row_filter`` selects the rows of ``source_df`` that are new in this run, and
    ``silver_df`` is the Silver table after the run.
    """

    def late_filter(cutoff: datetime | None) -> str:
        return f"{new_row_filter} AND ({is_new(source.incremental_column, cutoff)}) IS NOT TRUE"

    late = f"{late_filter(watermark)} AS late"
    missed = late_filter(source.reads_from(watermark))
    stale_hashes = _stale_row_hashes(table, source_df, silver_df)
    tagged_dfs = [
        source_df.selectExpr(f"if({missed}, 'missed', 'source') AS kind", late),
        silver_df.selectExpr("'silver' AS kind", late),
        stale_hashes.selectExpr("'stale' AS kind", "false AS late"),
    ]
    return aggregate(
        union_all(tagged_dfs),
        rows_recovered="count_if(kind = 'source' AND late)",
        rows_missed="count_if(kind = 'missed')",
        silver_rows="count_if(kind = 'silver')",
        silver_recovered="count_if(kind = 'silver' AND late)",
        stale_keys="count_if(kind = 'stale')",
    )


def _stale_row_hashes(
    table: SilverTable, source_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Return the 64-bit hash of each key's latest source row if that row is missing from Silver.

    A key can't be stale if all its source rows match the Silver row, so only hashes are shuffled
    for those keys. Full rows are shuffled only for the remaining keys, to find the latest record.
    """

    def hash_rows(df: DataFrame) -> DataFrame:
        return conform_to_schema(df, table.columns).selectExpr(f"{row_hash} AS _row")

    row_hash = fingerprint(table.columns)
    cleaned = table.clean(source_df)
    silver_hashes = hash_rows(silver_df)
    unmatched = hash_rows(cleaned).distinct().join(silver_hashes, "_row", "left_anti")
    candidate_keys = candidates(with_columns(cleaned, _row=row_hash), unmatched).select(
        *table.keys
    )
    latest = keep_latest(candidates(cleaned, candidate_keys), table.keys, table.order)
    return hash_rows(latest).join(silver_hashes, "_row", "left_anti")


def reconcile_row_counts(read: Callable[..., DataFrame]) -> DataFrame:
    """Reconcile row counts from Bronze to Gold for the dimensions and the sales fact.

    ``read`` returns the DataFrame for a table in any layer.
    """
    parents = {FACT_SALES: drop_soft_deleted(read(ORDERS)).select("order_id")}

    def reconcile_table(table: GoldTable) -> DataFrame:
        layers = map(read, (table.origin, table.sources[0], table))
        counts = _reconcile_table_rows(*layers, parents.get(table))
        return counts.selectExpr(f"{literal(table.name)} AS gold_table", "*")

    return union_all(map(reconcile_table, [*DIMENSIONS, FACT_SALES]))


def _reconcile_table_rows(
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Return one row with each layer's row count and whether Gold has the expected count.

    That is the Silver count minus soft-deleted rows and, if ``parents`` (orders) is given, orphans.
    """
    layers = [
        bronze.selectExpr("'bronze' AS kind"),
        silver.selectExpr(f"if({is_soft_deleted(silver)}, 'deleted', 'live') AS kind"),
        gold.selectExpr("'gold' AS kind"),
    ]
    if parents is not None:
        lookup = with_columns(parents, found="true")
        joined = skew_aware_lookup(
            drop_soft_deleted(silver), lookup, "order_id", ["order_item_id"]
        )
        layers.append(joined.filter("found IS NULL").selectExpr("'orphan' AS kind"))
    counts = aggregate(
        union_all(layers),
        bronze_rows="count_if(kind = 'bronze')",
        silver_rows="count_if(kind IN ('live', 'deleted'))",
        deleted_rows="count_if(kind = 'deleted')",
        orphan_rows="count_if(kind = 'orphan')",
        gold_rows="count_if(kind = 'gold')",
    )
    counts_match = "gold_rows = silver_rows - deleted_rows - orphan_rows"
    return with_columns(counts, status=f"if({counts_match}, 'PASS', 'FAIL')")


def partition_changes(before: VersionedTable, after: VersionedTable) -> DataFrame:
    """Compare two versions of a column-partitioned table.

    Returns each partition's row counts before and after, and the action applied to it.
    """
    columns = after.layout.partition_by
    versions = (
        before.read()
        .selectExpr(*columns, "false AS is_after")
        .union(after.read().selectExpr(*columns, "true AS is_after"))
    )
    counts = aggregate(
        versions,
        columns,
        rows_before="count_if(NOT is_after)",
        rows_after="count_if(is_after)",
    )
    partition_path = partition_path_expr(after.placement(columns))
    is_rewritten = is_in(partition_path, sorted(after.written_since(before.version)))
    action = f"""CASE WHEN rows_before = 0 THEN 'CREATED' WHEN rows_after = 0 THEN 'DROPPED'
        WHEN {is_rewritten} THEN 'REWRITTEN' ELSE 'UNTOUCHED' END"""
    return with_columns(counts, action=action)


def sales_profile(sales: DataFrame) -> DataFrame:
    """Count the total, undelivered and unreviewed items and orders in the sales fact."""
    orders = aggregate(
        sales,
        ["order_id"],
        items="count(*)",
        pending="count_if(late_delivery_flag = 'Pending')",
        unreviewed="count_if(review_category = 'No Review')",
    )
    return aggregate(
        orders,
        sales_rows="coalesce(sum(items), 0)",
        pending_rows="coalesce(sum(pending), 0)",
        no_review_rows="coalesce(sum(unreviewed), 0)",
        sales_orders="count(*)",
        pending_orders="count_if(pending > 0)",
        no_review_orders="count_if(unreviewed > 0)",
    )
