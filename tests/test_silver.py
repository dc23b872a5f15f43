"""Tests for the Bronze-to-Silver job."""

import pytest

from strata.jobs import silver as job
from strata.jobs.run import Run
from strata.operators.schemas import MissingColumnsError
from strata.plans import silver
from strata.plans.silver import CUSTOMERS, SHIPMENTS
from tests.shop import customer
from tests.support import at, raw, reopen_lake, collect_rows

CUSTOMER_NAME_EXPR = "rtrim('_', customer_id)"


def update(lake, run_id=None, run_time=None):
    """Run the job for customers and return counts of rows read, keys upserted, keys deleted and rows stored."""
    return job.bronze_to_silver(
        reopen_lake(lake), Run.start(run_id, run_time), [CUSTOMERS]
    )[0][1:]


def read_silver_customers(lake, *columns):
    return collect_rows(lake.silver(CUSTOMERS).read(), CUSTOMER_NAME_EXPR, *columns)


def manifest(lake, watermark=None):
    return collect_rows(
        lake.manifest(CUSTOMERS).since(watermark),
        "silver_run_id",
        CUSTOMER_NAME_EXPR,
        "operation",
    )


def test_externally_written_loads_are_processed_once(spark, lake):
    bronze_dir = lake.bronze(CUSTOMERS.source.name).path
    for name, expected in [("z", (1, 1, 0, 1)), ("a", (1, 1, 0, 2))]:
        raw(spark, *customer(name)).write.parquet(f"{bronze_dir}/export-{name}")
        assert update(lake) == expected


def test_new_file_in_known_directory_is_processed_once_without_growing_progress_state(
    spark, lake
):
    load_dir = f"{lake.bronze(CUSTOMERS.source.name).path}/day=1/site [a+%]"
    progress_states = []
    for name, expected in [("a", (1, 1, 0, 1)), ("b", (1, 1, 0, 2))]:
        raw(spark, *customer(name)).write.parquet(load_dir, mode="append")
        assert update(lake) == expected
        progress_states.append(lake.manifest(CUSTOMERS).progress)
    assert update(lake) == (0, 0, 0, 2)
    assert progress_states[0] == progress_states[1]


def test_unknown_table_name_raises_value_error():
    with pytest.raises(ValueError, match="silver_order"):
        silver.table_named("silver_order")
