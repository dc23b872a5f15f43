"""Tests for the Silver-to-Gold job and the warehouse that consumes its change feeds."""

from datetime import date

import pytest
from strata.jobs.refresh import TableWriter
from strata.jobs.run import Run
from strata.jobs.silver import bronze_to_silver
from strata.operators.quality import DuplicateKeyError
from strata.plans import gold, silver
from tests import shop
from tests.shop import customer, item, order, api_page, scan
from tests.support import (
    at,
    raw,
)

AS_OF = at("2018-09-01")
CUSTOMER_NAME_EXPR = "rtrim('_', customer_id)"

# Each of these changes also propagates to dependent Gold rows.
SECOND_LOAD = [
    customer("c2", is_deleted=1),
    order("o2", "2018-05-07"),
    item("o3"),
    shop.payment("o2", is_deleted=1),
    shop.shipment("h1", "o2"),
    shop.inventory("i2", warehouse_id="W2"),
    api_page("t2", scan("e2", "2018-05-03", "port")),
]
THIRD_LOAD = [
    customer("c2"),
    order("o1", is_deleted=1),
    order("o3", None),
    shop.review("r2", "o2", 3),
    shop.inventory("i1", warehouse_id="W2", inventory_status="low_stock"),
]


def build_full_refresh(lake, table):
    if table.is_mart:
        return table.build([build_full_refresh(lake, table.sources[0])], AS_OF)
    return table.build([lake.silver(source).read() for source in table.sources], AS_OF)


def read_feed(lake, run_id, table):
    return lake.feeds.feed(table.name, lake.feeds.of_run(run_id)).read()


def test_dimension_rejects_duplicate_keys(spark, lake):
    table, row = customer()
    with pytest.raises(DuplicateKeyError, match="silver_customers"):
        TableWriter(lake, Run.start()).build(
            gold.DIM_CUSTOMER, [raw(spark, table, row, row)]
        )
