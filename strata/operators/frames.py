"""Small DataFrame helpers shared by all query plans."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.functions.sql import quote


def aggregate(
    df: DataFrame, by: Sequence[str] = (), /, **aggregations: str
) -> DataFrame:
    """Group by the columns ``by`` and compute the named SQL aggregates."""
    return df.groupBy(*by).agg(*_to_aliased_columns(aggregations))


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Replace or add the named columns with SQL expressions, in one projection."""
    return (
        df.withColumns({name: expr(sql) for name, sql in columns.items()})
        if columns
        else df
    )


def observe_metrics(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return ``df`` with observed SQL metrics, and a function that fetches them after an action."""
    if not metrics:
        return df, dict
    observation = Observation()
    return (
        df.observe(observation, *_to_aliased_columns(metrics)),
        lambda: observation.get,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {quote(name)}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def summary_frame(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of summary rows, such as one per table, rule or stage.

    Each row is a sequence in schema order or a mapping by column name; extra keys are ignored.
    """
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]
