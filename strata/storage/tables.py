"""Partitioned Parquet tables that are updated by rewriting only the affected partitions."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal
from functools import cache
from typing import Self

from pyspark.sql import DataFrame

from strata.functions.sql import quote
from strata.operators.changes import changed_keys, effective_changes, split_feed
from strata.operators.cleaning import keep_latest
from strata.operators.frames import aggregate, with_columns
from strata.operators.joins import semi_join
from strata.operators.key_filter import candidates, split_candidates
from strata.operators.schemas import (
    column_changes,
    require_columns,
    union_with_schema_evolution,
)
from strata.operators.skew import has_hot_key
from strata.operators.totals import ControlTotals, sum_totals, control_total_aggregates
from strata.scratch import ScratchDir
from strata.storage.batches import Batch, BatchLog, read_parquet, write_parquet
from strata.storage.layout import (
    BUCKET_COLUMN,
    MONTH_COLUMN,
    Layout,
    partition_path_expr,
    select_partition_levels,
)

logger = logging.getLogger(__name__)

DEFAULT_BUCKETS = 32

# Compact when the file count exceeds SPARE_FILES per partition plus one per MIN_ROWS_PER_FILE rows.
SPARE_FILES = 4
MIN_ROWS_PER_FILE = 20_000

# Aggregates a DataFrame to one row per grouping key. Must support partial aggregation.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class VersionedTable:
    """A table snapshot. Every write returns the next version and leaves this one readable.

    Writes are copy-on-write: changed partitions go into a new batch, whose metadata (``note``)
    maps each current partition to its batch. Overwriting in place would not be atomic, would leave
    stale data in fully deleted partitions, and would remove files that readers are still using.

    ``wanted_buckets`` sets the bucket count of a new table, or re-buckets it on the next write.
    ``control`` is the column whose sum is stored as a control total alongside the row count.
    """

    log: BatchLog
    layout: Layout
    batch: Batch
    declared: Mapping[str, str] = field(default_factory=dict)
    wanted_buckets: int | None = None
    control: str | None = None

    @property
    def version(self) -> int:
        return self.batch.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def note(self) -> dict:
        return self.batch.note

    @property
    def columns(self) -> Mapping[str, str]:
        return self.note.get("columns", self.declared)

    @property
    def partitions(self) -> dict[str, int]:
        """Mapping of each current partition path to the number of the batch that contains it."""
        return self.note.get("partitions", {})

    @property
    def buckets(self) -> int:
        return self.note.get("buckets") or self.wanted_buckets or DEFAULT_BUCKETS

    @property
    def levels(self) -> list[str]:
        """The stored partition columns. If the layout differs, the next write migrates to it."""
        for partition in self.partitions:
            return [segment.partition("=")[0] for segment in partition.split("/")]
        return list(self.layout.levels)

    @property
    def totals(self) -> ControlTotals:
        """Control totals across all partitions, as computed from the files after each write."""
        stats = self.note.get("totals", {})
        if stats.keys() != self.partitions.keys():
            return ControlTotals(
                *aggregate(
                    self.read(), **control_total_aggregates(self.control)
                ).first()
            )
        return sum_totals(
            ControlTotals(count, amount and Decimal(amount))
            for count, amount in stats.values()
        )

    def written_since(self, version: int) -> set[str]:
        """Return the current partitions that were written after ``version``."""
        return {
            name
            for name, batch_number in self.partitions.items()
            if batch_number > version
        }

    def differing_from(self, other: Self) -> set[str]:
        """Return this version's partitions whose files are not shared with ``other``."""
        return {name for name, _ in self.partitions.items() - other.partitions.items()}

    def location(self, partition: str) -> str:
        return f"{self.log.folder(self.partitions[partition])}/{partition}"

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.columns:
            raise FileNotFoundError(f"No table was written to {self.log.path}")
        paths = [
            self.location(p)
            for p in self.partitions
            if partitions is None or p in partitions
        ]
        base_path = self.log.path if self.layout.partition_by else None
        return read_parquet(self.log.spark, paths, self.columns, base_path)

    def placement(self, columns: Collection[str]) -> dict[str, str]:
        """Return the SQL expression for each stored partition column derivable from ``columns``."""
        if not self.exists:
            return {}
        exprs = self.layout.level_values(self.columns, self.buckets, columns)
        return {level: expr for level, expr in exprs.items() if level in self.levels}

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match ``keys_df``, using partition pruning."""
        return read_for_keys([self], keys_df)[0]

    def overwrite(self, rows: DataFrame, /, **note: object) -> Self:
        """Replace all rows."""
        require_columns(rows, self.layout.address)
        partition_cols = self.layout.levels
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        rebalanced_df = self._with_levels(rows).hint("rebalance", *partition_cols)
        return self._write(
            rebalanced_df.sortWithinPartitions(*partition_cols, *self.layout.keys),
            set(),
            note,
        )

    def copy_from(self, source: Self, rows: DataFrame, /, **note: object) -> Self:
        """Overwrite the table with ``rows``, which must follow the file order of ``source``.

        Skips the shuffle when both tables have the same layout and bucket count.
        """
        if (source.layout, source.buckets) != (self.layout, self._next_buckets):
            return self.overwrite(rows, **note)
        require_columns(rows, self.layout.address)
        return self._write(
            self._with_levels(rows).sortWithinPartitions(*self._order), set(), note
        )

    def merge(self, rows: DataFrame, reducer: Reducer) -> Self:
        """Merge ``rows`` in, combining each key's existing and incoming rows with ``reducer``."""
        if self.layout.rows_can_move:
            raise ValueError(
                f"Merging needs the key of {self.log.path} to decide the partition"
            )
        keys = self.layout.keys
        require_columns(rows, keys)
        # Range partitioning can't split a hot key, so pre-aggregating is worth the extra shuffle.
        incoming_df = reducer(rows, keys) if has_hot_key(rows, keys) else rows
        if not self.exists:
            return self._write(
                self._reduced(self.read(), incoming_df, reducer), set(), {}
            )
        return self._rewrite(rows, incoming_df, reducer, {})

    def upsert(
        self, rows: DataFrame, deleted: DataFrame | None = None, /, **note: object
    ) -> Self:
        """Delete the ``deleted`` keys, then upsert ``rows``. Keys must be unique in each input.

        If the schemas differ, the table evolves to include the columns of both, and the
        differences are logged and recorded in the batch metadata as ``column_changes``.
        """
        keys_df = changed_keys(rows, self.layout.keys, deleted)
        if not self.exists:
            return self.overwrite(rows, **note)
        if not self.layout.rows_can_move:
            return self._edit(rows, deleted, note)
        with ScratchDir(self.log.spark) as scratch:
            deletes_df = scratch.materialize(
                self.read_for(keys_df).select(*self.layout.address)
            )
            return self._edit(rows, deletes_df, note)

    def apply(
        self, feed_df: DataFrame, stored: DataFrame | None = None, /, **note: object
    ) -> Self:
        """Apply a change feed with one row per key.

        Partitions with only no-op changes are not rewritten. Pass the existing rows for the
        feed's keys as ``stored`` to skip looking them up.
        """
        keys = self.layout.keys
        rows, deleted = split_feed(feed_df, keys)
        if not self.exists or column_changes(self.columns, dict(rows.dtypes)):
            return self.upsert(rows, deleted, **note)
        if stored is None:
            keys_df = feed_df.select(*keys)
            stored = candidates(
                self.read(*find_partitions_for_keys([self], keys_df)), keys_df
            )
        with ScratchDir(self.log.spark) as scratch:
            changes_df = scratch.materialize(
                effective_changes(stored, feed_df, keys, self.layout.address)
            )
            # An update with the same key and partition replaces the existing row without a delete.
            same_address = " AND ".join(
                f"old.{c} <=> new.{c}" for c in map(quote, self.layout.address)
            )
            deletes_df = changes_df.filter(
                f"old IS NOT NULL AND (new IS NULL OR NOT ({same_address}))"
            ).select("old.*")
            upserts_df = changes_df.filter("new IS NOT NULL").select("new.*")
            return self._edit(upserts_df, deletes_df, note)

    def superseded(self) -> list[tuple[str, str]]:
        """Return (batch directory, name) for each older partition this version doesn't use."""
        return self._superseded_in(self.log.numbers())

    def tidy(self) -> None:
        """Vacuum the superseded partitions that were written in this run.

        Earlier versions can't be read afterwards. Files from other runs are never deleted.
        """
        fs = self.log.files
        live_batches = {self.version, *self.partitions.values()}
        owned_batches = [
            number for number in self.log.numbers() if fs.owns(self.log.folder(number))
        ]
        for number in owned_batches:
            if number < self.version and number not in live_batches:
                fs.remove_own(self.log.folder(number))
        for batch_dir, partition in self._superseded_in(
            live_batches.intersection(owned_batches)
        ):
            fs.remove_own(batch_dir, partition)

    @property
    def _next_buckets(self) -> int:
        return self.wanted_buckets or self.buckets

    @property
    def _order(self) -> list[str]:
        return list(dict.fromkeys([*self.layout.levels, *self.layout.keys]))

    def _with_levels(self, rows: DataFrame) -> DataFrame:
        exprs = self.layout.level_values(
            dict(rows.dtypes), self._next_buckets, rows.columns
        )
        return with_columns(rows, **exprs)

    def _edit(self, rows: DataFrame, deletes_df: DataFrame | None, note: dict) -> Self:
        """Delete the rows matching ``deletes_df`` on key and partition, then upsert ``rows``."""
        if schema_changes := column_changes(self.columns, dict(rows.dtypes)):
            logger.warning(
                "Rows for %s differ in columns: %s", self.log.path, schema_changes
            )
            note["column_changes"] = [change._asdict() for change in schema_changes]
        changes_df = with_columns(rows, _set="true")
        if deletes_df is not None:
            tombstones_df = with_columns(
                deletes_df.select(*self.layout.address), _set="false"
            )
            changes_df = union_with_schema_evolution(changes_df, tombstones_df)
        return self._rewrite(changes_df, changes_df, _deduplicate_by_precedence, note)

    def _rewrite(
        self, changes_df: DataFrame, rows: DataFrame, reducer: Reducer, note: dict
    ) -> Self:
        """Merge ``rows`` into the partitions affected by ``changes_df`` using ``reducer``.

        Existing rows that can't match an incoming key are copied without a shuffle, unless all
        rows are being repartitioned. Both inputs are read more than once. Emptied partitions are
        dropped. If there are no changes, only the ``note`` metadata is committed, if any.
        """
        (affected,) = find_partitions_for_keys([self], changes_df)
        if not affected and changes_df.isEmpty():
            if not note:
                return self
            return replace(
                self, batch=self.log.publish(self.log.draft(), **self.note | note)
            )
        dtypes = union_with_schema_evolution(self.read(()), rows).dtypes
        types_changed = any(
            self.columns.get(name, dtype) != dtype for name, dtype in dtypes
        )
        if (
            types_changed
            or self._next_buckets != self.buckets
            or self.levels != list(self.layout.levels)
        ):
            return self._write(self._reduced(self.read(), rows, reducer), set(), note)
        stored = self.read(affected)
        if self._is_worth_copying(affected, stored, changes_df):
            candidates_df, unmatched_df = split_candidates(
                stored, changes_df.select(*self.layout.keys)
            )
            combined_df = union_with_schema_evolution(
                self._reduced(candidates_df, rows, reducer),
                self._with_levels(unmatched_df),
            )
            merged_df = combined_df.sortWithinPartitions(*self._order)
        else:
            merged_df = self._reduced(stored, rows, reducer)
        return self._write(merged_df, self.partitions.keys() - affected, note)

    def _reduced(
        self, stored: DataFrame, rows: DataFrame, reducer: Reducer
    ) -> DataFrame:
        """Reduce both inputs to one row per partition and key, reusing the shuffle for the write.

        Range partitioning co-locates each key, limits partitions per task and splits skewed ones.
        """
        combined_df = self._with_levels(union_with_schema_evolution(stored, rows))
        return reducer(combined_df.repartitionByRange(*self._order), self._order)

    def _is_worth_copying(
        self, affected: set[str], stored: DataFrame, changes_df: DataFrame
    ) -> bool:
        """Return whether the ``stored`` rows outnumber the changes and need no file compaction."""
        row_count = sum(
            count
            for p, (count, _) in self.note.get("totals", {}).items()
            if p in affected
        )
        max_files = SPARE_FILES * len(affected) + row_count // MIN_ROWS_PER_FILE
        return len(stored.inputFiles()) <= max_files and changes_df.count() < row_count

    def _write(self, rows: DataFrame, kept: set[str], note: dict) -> Self:
        """Commit ``rows``, already clustered by partition, and retain the ``kept`` partitions."""
        staging_dir = self.log.draft()
        batch_number = self.log.next_number()
        columns = {
            name: dtype
            for name, dtype in rows.dtypes
            if name not in (MONTH_COLUMN, BUCKET_COLUMN)
        }
        write_parquet(rows, staging_dir, list(self.layout.levels))
        written_totals = self._read_back(staging_dir, columns)
        if kept & written_totals.keys():
            raise RuntimeError(
                f"Rows for {self.log.path} changed while they were being merged"
            )

        def get_retained_metadata(key: str) -> dict:
            return {
                name: value
                for name, value in self.note.get(key, {}).items()
                if name in kept
            }

        batch = self.log.publish(
            staging_dir,
            batch_number,
            **note,
            columns=columns,
            buckets=self._next_buckets,
            partitions=get_retained_metadata("partitions")
            | dict.fromkeys(written_totals, batch_number),
            totals=get_retained_metadata("totals") | written_totals,
        )
        return replace(self, batch=batch)

    def _read_back(
        self, staging_dir: str, columns: Mapping[str, str]
    ) -> dict[str, list]:
        """Return the row count and control total (as a string) of each staged partition."""
        partition_types = self.layout.level_types(columns)
        control_types = {self.control: columns[self.control]} if self.control else {}
        paths = [
            f"{staging_dir}/{name}" for name in self.log.files.children(staging_dir)
        ]
        staged_df = read_parquet(
            self.log.spark, paths, control_types | partition_types, staging_dir
        )
        totals_df = aggregate(
            staged_df, list(partition_types), **control_total_aggregates(self.control)
        )
        path_expr = partition_path_expr({level: level for level in partition_types})
        partition_totals = totals_df.selectExpr(
            path_expr, "rows", "string(control_total)"
        ).collect()
        return {name: totals for name, *totals in sorted(partition_totals)}

    def _superseded_in(self, batch_numbers: Collection[int]) -> list[tuple[str, str]]:
        earlier_batches = (
            self.log.get(number) for number in batch_numbers if number < self.version
        )
        superseded = (
            (self.log.folder(batch.number), name)
            for batch in earlier_batches
            for name, partition_version in batch.note["partitions"].items()
            if partition_version == batch.number != self.partitions.get(name)
        )
        return [
            location
            for location in superseded
            if self.log.files.exists("/".join(location))
        ]


def find_partitions_for_keys(
    tables: Sequence[VersionedTable], keys_df: DataFrame
) -> list[set[str]]:
    """Return each table's partitions that may contain the keys, or all if pruning isn't possible.

    Tables with the same partitioning share one scan of the keys. Only partition paths are
    collected to the driver, at most one per bucket and calendar period.
    """

    @cache
    def collect_paths(expression: str) -> set[str]:
        return {path for (path,) in keys_df.selectExpr(expression).distinct().collect()}

    def prune_partitions(table: VersionedTable) -> set[str]:
        partition_exprs = table.placement(keys_df.columns)
        if not (partition_exprs and table.partitions):
            return set(table.partitions)
        key_paths = collect_paths(partition_path_expr(partition_exprs))
        return {
            name
            for name in table.partitions
            if select_partition_levels(name, partition_exprs) in key_paths
        }

    return list(map(prune_partitions, tables))


def read_for_keys(
    tables: Sequence[VersionedTable], keys_df: DataFrame
) -> list[DataFrame]:
    """Read each table's rows that match ``keys_df``, using partition pruning."""
    pruned = zip(tables, find_partitions_for_keys(tables, keys_df))
    return [
        semi_join(candidates(table.read(partitions), keys_df), keys_df)
        for table, partitions in pruned
    ]


def _deduplicate_by_precedence(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key (upsert > tombstone > unflagged existing row), then drop tombstones."""
    return keep_latest(rows, keys, ["_set"]).filter("_set IS NOT FALSE").drop("_set")
