"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from strata.files import HadoopFileSystem

# Snappy only compresses repeated sequences, so hexadecimal IDs are twice as large as with zstd.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session can do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A temporary directory under the checkpoint directory, deleted on close or application exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/strata-{uuid.uuid4().hex}"
        )
        self._files = HadoopFileSystem(spark, self.folder)
        self._files.make_temporary(self.folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def materialize(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` and read it back to truncate its lineage and give Spark size statistics."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        # Disabling dictionary encoding speeds up writes and improves broadcast size estimates.
        writer = df.write.options(**COMPRESSION).option(
            "parquet.enable.dictionary", "false"
        )
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        self._files.remove_own(self.folder)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in scratch storage for the lifetime of the application."""
    return ScratchDir(df.sparkSession).materialize(df)
