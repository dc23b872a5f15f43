"""Partner database queries. Each processes the loads in two batches, split at ``cutoff``."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from strata.functions.measures import money_sum
from strata.functions.sql import is_in
from strata.jobs import partners as job
from strata.jobs.run import Run
from strata.operators.frames import aggregate, union_all
from strata.operators.schemas import union_with_schema_evolution
from strata.plans.partners import EXTRACT_KEY, TABLE_KEY, TABLES, profile_silver_table
from strata.queries.history import History
from strata.queries.replay import CUTOFF, scratch_lake
from strata.sources.schemas import DB_ROWS, DB_TABLES


def db_schema_drift(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Report columns added, removed or retyped between a table's consecutive schema snapshots."""
    lake = scratch_lake(spark)
    batches = History(spark, folder).split([cutoff])
    return union_all(
        job.track_schemas(lake, batch.raw(DB_TABLES), Run.start()) for batch in batches
    )


def db_table_discovery(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Report configured, unconfigured, missing and new tables for each database and run."""
    lake = scratch_lake(spark)
    return union_all(
        job.report_tables(lake, batch.raw(DB_TABLES), batch.raw(DB_ROWS), Run.start())
        for batch in History(spark, folder).split([cutoff])
    )


def db_typed_landing(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return Bronze cells cast to their declared types, or as strings where casting is lossy."""
    lake = scratch_lake(spark)
    for batch in History(spark, folder).split([cutoff]):
        job.land_extracts(lake, batch.raw(DB_TABLES), batch.raw(DB_ROWS), Run.start())
    return lake.bronze(job.TYPED_CELLS).read().drop(*EXTRACT_KEY)


def db_standardize_to_silver(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Summarize rows read, cast failures and Silver metrics for each database and table."""
    history = History(spark, folder)
    lake = scratch_lake(spark)
    batches = history.split([cutoff])
    cast_failures_df = union_all(
        job.standardize(lake, batch.raw(DB_ROWS), Run.start()) for batch in batches
    )
    source_df = history.raw(DB_ROWS).filter(is_in("table_name", TABLES))
    metric_dfs = [
        source_df.selectExpr(*TABLE_KEY, "1L AS rows_read"),
        cast_failures_df.selectExpr(*TABLE_KEY, "1L AS unfit_values"),
        *(
            profile_silver_table(lake.read(table), name)
            for name, table in TABLES.items()
        ),
    ]
    combined_df = reduce(union_with_schema_evolution, metric_dfs)
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in combined_df.columns
        if name not in TABLE_KEY
    }
    return aggregate(
        combined_df,
        TABLE_KEY,
        **sum_exprs | {"control_total": money_sum("control_total")},
    )
