"""Derive the tables of any layer on demand from a folder of raw tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from strata.functions.sql import to_ddl, literal
from strata.operators.skew import find_hot_keys
from strata.plans import facts, silver
from strata.plans.gold import GoldTable
from strata.plans.silver import SilverTable
from strata.session import map_concurrently
from strata.sources.schemas import LOADED_AT, RawTable


@dataclass(frozen=True)
class History:
    """The load history in ``<folder>/<raw table>.parquet``, limited to ``[start, end)``."""

    spark: SparkSession
    folder: str
    start: datetime | None = None
    end: datetime | None = None

    @property
    def holds(self) -> str:
        """SQL predicate matching the raw rows loaded within this time range."""
        bounds = ((">=", self.start), ("<", self.end))
        conditions = [
            f"{LOADED_AT} {op} {literal(bound)}" for op, bound in bounds if bound
        ]
        return " AND ".join(conditions) or "true"

    def before(self, end: datetime | None) -> "History":
        return replace(self, end=end)

    def since(self, start: datetime | None) -> "History":
        return replace(self, start=start)

    def split(self, cutoffs: Sequence[datetime]) -> list["History"]:
        """Split the history into consecutive batches at ``cutoffs``."""
        intervals = pairwise([self.start, *cutoffs, self.end])
        return [replace(self, start=start, end=end) for start, end in intervals]

    def path(self, table: RawTable) -> str:
        return f"{self.folder.rstrip('/')}/{table.file_name}"

    def raw(self, table: RawTable) -> DataFrame:
        df = self.spark.read.schema(to_ddl(table.landed_columns)).parquet(
            self.path(table)
        )
        return df.filter(self.holds)

    def silver(self, table: SilverTable) -> DataFrame:
        return table.current(self.raw(table.source))

    def sources(
        self, table: GoldTable, as_of: datetime | None = None
    ) -> list[DataFrame]:
        """Return the input DataFrames of a Gold table."""
        if table.is_mart:
            return [self.gold(source, as_of) for source in table.sources]
        return [self.silver(source) for source in table.sources]

    def gold(self, table: GoldTable, as_of: datetime | None = None) -> DataFrame:
        return table.build(self.sources(table, as_of), as_of)

    def sales(self, shipments: bool = False, reviews: bool = False) -> DataFrame:
        """Build the sales fact table, reading shipments and reviews only when requested."""
        return facts.fact_sales(
            self.silver(silver.ORDER_ITEMS),
            self.silver(silver.ORDERS),
            self.silver(silver.SHIPMENTS) if shipments else None,
            self.silver(silver.REVIEWS) if reviews else None,
        )

    def popular_ids(self, *columns: str) -> dict[str, list]:
        """Estimate hot keys per sales column from the raw rows, which are far cheaper to scan."""

        def get_hot_keys(column: str) -> list:
            table = (
                silver.ORDERS if column in silver.ORDERS.columns else silver.ORDER_ITEMS
            )
            return find_hot_keys(table.clean(self.raw(table.source)), column)[column]

        return dict(zip(columns, map_concurrently(self.spark, get_hot_keys, columns)))
