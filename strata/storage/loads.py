"""Track the loads in a Bronze directory that a consumer hasn't processed yet."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame

from strata.functions.sql import to_ddl
from strata.operators.frames import summary_frame
from strata.operators.joins import anti_join
from strata.operators.schemas import require_columns, union_with_schema_evolution
from strata.storage.batches import (
    BATCH_PREFIX,
    Batch,
    BatchLog,
    read_parquet,
    write_parquet,
)

# Ledger of external files a consumer has processed, in a hidden path within its checkpoint batches.
LEDGER = "_delivered/files"
LEDGER_COLUMNS = {"file_path": "string"}


@dataclass(frozen=True)
class PendingLoads:
    """Unprocessed loads and the checkpoint (``position``) to save after processing them.

    A load is an ingest batch or an externally written Parquet file (``delivered``) at any depth.
    External files are tracked by path, so they must be written atomically and never modified.
    """

    bronze: BatchLog
    batches: list[Batch]
    delivered: list[str]
    position: dict

    def __len__(self) -> int:
        return len(self.batches) + len(self.delivered)

    def read(self, required: Sequence[str] = ()) -> DataFrame:
        """Union all loads, each read with its own schema. Fails if one lacks a required column."""
        spark = self.bronze.spark
        paths_by_schema = defaultdict(list)
        for batch in self.batches:
            paths_by_schema[to_ddl(batch.note["columns"])].append(
                self.bronze.folder(batch.number)
            )
        dfs = [
            spark.read.schema(schema).parquet(*paths)
            for schema, paths in paths_by_schema.items()
        ]
        if self.delivered:
            dfs.append(self._read_delivered())
        for df in dfs:
            require_columns(df, required)
        return reduce(union_with_schema_evolution, dfs)

    def count(self) -> int:
        """Count rows using batch metadata and the Parquet footers of external files."""
        batch_row_count = sum(batch.note["rows"] for batch in self.batches)
        return batch_row_count + (
            self._read_delivered().count() if self.delivered else 0
        )

    def record(self, staging_dir: str) -> None:
        """Add external files to the ledger in the staging directory that will hold ``position``."""
        if self.delivered:
            write_parquet(
                _paths_to_df(self.bronze, self.delivered), f"{staging_dir}/{LEDGER}"
            )

    def _read_delivered(self) -> DataFrame:
        return self.bronze.spark.read.parquet(
            *map(_escape_glob, self.delivered), mergeSchema=True
        )


def loads_after(
    bronze: BatchLog, position: Mapping, consumer_log: BatchLog | None = None
) -> PendingLoads:
    """Return the loads after the ``position`` saved in ``consumer_log``, or all if it is empty."""
    last_batch_number = position.get("batch", 0)
    has_ledger = position.get("has_ledger", False)
    batches = bronze.after(last_batch_number)
    external_files = _list_external_files(bronze)
    if external_files and has_ledger:
        processed_df = read_parquet(
            bronze.spark, [f"{consumer_log.folder('*')}/{LEDGER}"], LEDGER_COLUMNS
        )
        pending_df = anti_join(_paths_to_df(bronze, external_files), processed_df)
        external_files = [path for (path,) in pending_df.collect()]
    next_position = {
        "batch": batches[-1].number if batches else last_batch_number,
        "has_ledger": has_ledger or bool(external_files),
    }
    return PendingLoads(bronze, batches, external_files, next_position)


def _list_external_files(bronze: BatchLog) -> list[str]:
    """List files outside batch directories. Spark skips marker files and in-progress output."""
    children = bronze.files.children(bronze.path)
    root_paths = [
        _escape_glob(path)
        for name, path in children.items()
        if not name.startswith(BATCH_PREFIX)
    ]
    if not root_paths:
        return []
    files_df = bronze.spark.read.load(
        root_paths, "binaryFile", recursiveFileLookup=True
    )
    return sorted(map(unquote, files_df.inputFiles()))


def _paths_to_df(bronze: BatchLog, paths: Sequence[str]) -> DataFrame:
    return summary_frame(bronze.spark, zip(paths), to_ddl(LEDGER_COLUMNS))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
