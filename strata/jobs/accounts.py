"""Row counts and control totals for merges into stored tables."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

from strata.operators.changes import feed_effect
from strata.plans.gold import GoldTable
from strata.plans.silver import AUDIT_COLUMNS, SilverTable
from strata.session import map_concurrently
from strata.storage.tables import VersionedTable


class TableChange(NamedTuple):
    """A table's versions before and after a merge, and the change feed applied, if any."""

    table: SilverTable | GoldTable
    before: VersionedTable
    after: VersionedTable
    feed: DataFrame | None = None


class MergeStats(NamedTuple):
    """Counts of keys inserted, updated and deleted; ``changed`` is None if not requested."""

    table_name: str
    rows_before: int
    inserted: int
    changed: int | None
    deleted: int
    rows_after: int
    control_total: Decimal | None


def compute_merge_stats(
    changes: Sequence[TableChange], compare_values: bool = True
) -> list[MergeStats]:
    """Compute merge statistics for each change from the partitions it replaced and wrote."""

    def compute_table_stats(change: TableChange) -> MergeStats:
        table, before, after, feed_df = change
        updated = deleted = 0
        if feed_df is not None and (
            replaced_partitions := before.differing_from(after)
        ):
            value_columns = _value_columns(change) if compare_values else []
            counts_df = feed_effect(
                before.read(replaced_partitions), feed_df, table.keys, value_columns
            )
            updated, deleted = counts_df.first()
        totals_before = before.totals
        totals_after = after.totals
        return MergeStats(
            table_name=table.name,
            rows_before=totals_before.rows,
            inserted=totals_after.rows - totals_before.rows + deleted,
            changed=updated if compare_values else None,
            deleted=deleted,
            rows_after=totals_after.rows,
            control_total=totals_after.control_total,
        )

    return map_concurrently(changes[0].after.log.spark, compute_table_stats, changes)


def _value_columns(change: TableChange) -> list[str]:
    """Return the columns to compare when detecting updates.

    Silver audit columns and Gold doubles are excluded, so that new audit values and floating-point
    noise in recomputed means don't count as updates.
    """
    columns = change.after.columns
    if isinstance(change.table, GoldTable):
        return [name for name, data_type in columns.items() if data_type != "double"]
    return [name for name in columns if name not in AUDIT_COLUMNS]
