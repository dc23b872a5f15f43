"""Partitioning and bucketing layouts for stored tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from strata.functions.hashing import hash_bucket
from strata.functions.sql import literal, quote
from strata.functions.times import month_number

MONTH_COLUMN = "_month"
BUCKET_COLUMN = "_bucket"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A table's key columns and partitioning scheme.

    Rows are hash-bucketed by the key, or by its subset ``bucket_by`` to co-locate related rows such
    as an order's items. With ``month_of``, each month of that date column has its own buckets, so
    recent changes don't rewrite historical partitions. With ``partition_by``, the table is
    partitioned by those date or integer columns instead.
    """

    keys: tuple[str, ...]
    bucket_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    month_of: str | None = None

    @property
    def levels(self) -> dict[str, tuple[str, ...]]:
        """The partition columns, outermost first, mapped to their source columns."""
        if self.partition_by:
            return {name: (name,) for name in self.partition_by}
        month_level = {MONTH_COLUMN: (self.month_of,)} if self.month_of else {}
        return month_level | {BUCKET_COLUMN: self.bucket_by or self.keys}

    @property
    def address(self) -> tuple[str, ...]:
        """The key columns plus any other columns that determine a row's partition."""
        source_columns = (name for columns in self.levels.values() for name in columns)
        return tuple(dict.fromkeys([*self.keys, *source_columns]))

    @property
    def rows_can_move(self) -> bool:
        return self.address != self.keys

    def level_types(self, dtypes: Mapping[str, str]) -> dict[str, str]:
        """Return each partition column's type, given the table's column types."""
        return {level: dtypes.get(level, "int") for level in self.levels}

    def level_values(
        self,
        dtypes: Mapping[str, str],
        num_buckets: int,
        available_columns: Collection[str],
    ) -> dict[str, str]:
        """Return a SQL expression for each partition column derivable from ``available_columns``."""

        def build_expr(level: str) -> str:
            if level == BUCKET_COLUMN:
                return hash_bucket(
                    {name: dtypes[name] for name in self.levels[BUCKET_COLUMN]},
                    num_buckets,
                )
            return (
                month_number(quote(self.month_of))
                if level == MONTH_COLUMN
                else quote(level)
            )

        derivable_levels = (
            level
            for level, columns in self.levels.items()
            if set(columns) <= set(available_columns)
        )
        return {level: build_expr(level) for level in derivable_levels}


def partition_path_expr(partition_exprs: Mapping[str, str]) -> str:
    """Build a SQL expression for the partition path Spark uses for these columns and values."""
    segments = (
        f"concat({literal(level + '=')}, coalesce(CAST({expr} AS string), '{NULL_PARTITION}'))"
        for level, expr in partition_exprs.items()
    )
    return f"concat_ws('/', {', '.join(segments)})"


def select_partition_levels(path: str, levels: Collection[str]) -> str:
    """Return the partition path with only the segments for the given ``levels``."""
    return "/".join(
        segment for segment in path.split("/") if segment.partition("=")[0] in levels
    )
