"""Skew-resistant ``lag`` over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.functions.sql import quote_all
from strata.operators.frames import with_columns


def with_previous_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the group's preceding row (null if none).

    A plain ``lag`` sorts a whole group in one task. Instead, rows are range-partitioned evenly
    and ``lag`` runs within each partition. A second window over the boundary rows, at most two
    per group and partition, then fills in the first row of each partition.
    ``order_by`` must be unique within a group; nulls sort first.
    """

    def window(bucket: str) -> str:
        return f"OVER (PARTITION BY {quote_all(group_by)}, {bucket} ORDER BY {quote_all(order_by)})"

    lag = f"lag(struct({quote_all(columns)}))"
    partitioned = with_columns(
        df.repartitionByRange(*group_by, *order_by), _slice="spark_partition_id()"
    )
    lagged = with_columns(
        partitioned,
        previous=f"{lag} {window('_slice')}",
        _followed=f"lead(true) {window('_slice')}",
    )
    boundary_bucket = "if(previous IS NULL OR _followed IS NULL, -1, _slice)"
    filled = with_columns(
        lagged, previous=f"coalesce(previous, {lag} {window(boundary_bucket)})"
    )
    return filled.drop("_slice", "_followed")
