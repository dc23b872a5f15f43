"""Helpers for replaying a folder's load history through the jobs in an isolated lake."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from strata.jobs.gold import GoldResult, silver_to_gold
from strata.jobs.land import land_rows
from strata.jobs.run import Run
from strata.jobs.silver import merge_rows
from strata.lake import Lake
from strata.plans import gold
from strata.plans.gold import GoldTable
from strata.plans.silver import SilverTable
from strata.queries.history import History
from strata.scratch import ScratchDir
from strata.session import map_concurrently
from strata.sources.schemas import RawTable

# Default query dates, which can be overridden with keyword arguments.
# AS_OF is the reporting timestamp. Two-run replays split the loads at CUTOFF, and three-run
# replays split them at CUTOFFS.
AS_OF = datetime(2018, 9, 1, tzinfo=timezone.utc)
CUTOFF = datetime(2018, 8, 1, tzinfo=timezone.utc)
CUTOFFS = (datetime(2018, 6, 1, tzinfo=timezone.utc), CUTOFF)

# Fixed regardless of data volume: a larger bucket has more files and is written by more tasks.
SCRATCH_BUCKETS = 4


def scratch_lake(
    spark: SparkSession, num_buckets: int = SCRATCH_BUCKETS, **options: object
) -> Lake:
    """Create an empty lake in shared scratch space for the lifetime of the application.

    Session views are disabled unless enabled through ``options``.
    """
    return Lake(
        spark,
        ScratchDir(spark).folder,
        num_buckets,
        **{"session_views": False} | options
    )


@contextmanager
def temporary_lake(spark: SparkSession) -> Iterator[Lake]:
    """Yield a scratch lake that is deleted on exit, for queries that return only a summary."""
    with ScratchDir(spark) as scratch:
        yield Lake(spark, scratch.folder, SCRATCH_BUCKETS, session_views=False)


def reopen_lake(lake: Lake) -> Lake:
    """Reopen a scratch lake from persisted state only, as a new application would."""
    return Lake(lake.spark, lake.root, lake.buckets, session_views=lake.session_views)


def get_raw_sources(tables: Iterable[SilverTable]) -> list[RawTable]:
    return list(dict.fromkeys(table.source for table in tables))


def land_in_bronze(
    lake: Lake, batch: History, tables: Sequence[RawTable], run: Run
) -> int:
    """Land a batch of loads in Bronze and return the total row count."""
    row_counts = map_concurrently(
        lake.spark, lambda t: land_rows(lake, t.name, batch.raw(t), run), tables
    )
    return sum(row_counts)


def run_silver_increment(
    lake: Lake, batch: History, tables: Sequence[SilverTable]
) -> None:
    """Merge a batch of loads into Silver in a single run."""
    run = Run.start()
    map_concurrently(
        lake.spark, lambda t: merge_rows(lake, t, batch.raw(t.source), run), tables
    )


def run_gold_increment(
    lake: Lake, batch: History, tables: Sequence[GoldTable], as_of: datetime
) -> GoldResult:
    """Merge a batch of loads into Silver, then refresh the given Gold tables."""
    run_silver_increment(lake, batch, gold.silver_inputs(tables))
    return silver_to_gold(lake, Run.start(), as_of, tables)
