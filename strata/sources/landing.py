"""Read warehouse CSV files and saved carrier responses from the landing zone.

Spark's file sources skip empty files and names starting with a dot or an underscore, and can't
hash a file without loading it into memory. Executors therefore use Arrow file systems, which
handle all files the same way regardless of name or size.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from strata.files import HadoopFileSystem
from strata.functions.csv_text import BYTE_ORDER_MARK
from strata.functions.sql import literal
from strata.operators.frames import with_columns, summary_frame
from strata.workers import distribute_library

# Target split size. Splits end on line boundaries, and a task holds one in memory at a time.
SPLIT_BYTES = 8 << 20

FILE_METADATA_SCHEMA = """struct<sha256: string, header: binary,
    splits: array<struct<offset: long, size: long, checksum: long, start: long>>>"""

_URI = re.compile(r"(\w+):(?://([^/]*))?/(.*)", re.DOTALL)


class ChangedWhileReadError(OSError):
    """Raised when a file changes between hashing and parsing. The next run will ingest it."""


def list_files(
    spark: SparkSession, directory: str, suffix: str, loaded_at: datetime
) -> DataFrame:
    """Return file_path and loaded_at for each file under ``directory`` ending in ``suffix``."""
    distribute_library(spark)
    root_uri = HadoopFileSystem(spark, directory).qualified(directory)
    filesystem, base_path = _locate(root_uri)
    entries = filesystem.get_file_info(fs.FileSelector(base_path, recursive=True))
    relative_paths = (
        entry.path.removeprefix(base_path) for entry in entries if entry.is_file
    )
    rows = [(root_uri + path,) for path in relative_paths if path.endswith(suffix)]
    files_df = summary_frame(spark, rows, "file_path string")
    return with_columns(
        _repartition_for_io(files_df, "file_path"), loaded_at=literal(loaded_at)
    )


def with_content(files_df: DataFrame) -> DataFrame:
    """Add each file's full text as ``content``, or null if the file can't be opened."""
    read_udf = udf(_read_file_bytes, "binary", useArrow=False)
    return files_df.withColumn(
        "content", read_udf.asNondeterministic()("file_path").cast("string")
    )


def with_file_metadata(
    files_df: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Add each text file's ``sha256``, ``header`` line and ``splits`` in a single streaming pass.

    A split's ``start`` is the number of non-empty lines before it. Unreadable files get nulls.
    """
    metadata_udf = udf(
        lambda path: _compute_file_metadata(path, split_bytes),
        FILE_METADATA_SCHEMA,
        useArrow=False,
    )
    metadata_df = files_df.withColumn("outline", metadata_udf("file_path")).select(
        *files_df.columns, "outline.*"
    )
    return with_columns(metadata_df, header="CAST(header AS string)")


def read_split_contents(files_df: DataFrame) -> DataFrame:
    """Expand ``with_file_metadata`` output to one row per split, with ``start`` and ``content``."""
    splits_df = _repartition_for_io(
        files_df.selectExpr("* EXCEPT (splits)", "inline(splits)"),
        "file_path",
        "offset",
    )
    content_df = splits_df.mapInArrow(
        _read_splits, with_columns(splits_df, content="binary(NULL)").schema
    )
    return with_columns(content_df, content="CAST(content AS string)")


def _repartition_for_io(df: DataFrame, *columns: str) -> DataFrame:
    """Set an explicit partition count so AQE doesn't coalesce these small but I/O-heavy rows."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *columns
    )


def _compute_file_metadata(path: str, split_bytes: int) -> tuple | None:
    digest = hashlib.sha256()
    header = None
    splits = []
    offset = 0
    line_count = 0
    try:
        for chunk in _iter_chunks(path, split_bytes):
            digest.update(chunk)
            content = chunk if offset else chunk.removeprefix(BYTE_ORDER_MARK.encode())
            offset += len(chunk)
            splits.append(
                (offset - len(content), len(content), zlib.crc32(content), line_count)
            )
            lines = content.replace(b"\r\n", b"\n").split(b"\n")
            header = header or next(filter(None, lines), None)
            line_count += len(lines) - lines.count(b"")
    except OSError:
        return None
    return digest.hexdigest(), header, splits


def _iter_chunks(path: str, chunk_size: int) -> Iterator[bytes]:
    """Yield a file in chunks of roughly ``chunk_size`` bytes, aligned to line boundaries."""
    with _open(path) as file:
        remainder = b""
        while data := file.read(chunk_size):
            complete_lines, newline, remainder = (remainder + data).rpartition(b"\n")
            if newline:
                yield complete_lines + newline
        if remainder:
            yield remainder


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = batch.select(["file_path", "offset", "size", "checksum"]).to_pylist()
        for index, split in enumerate(splits):
            with _open(split["file_path"]) as file:
                data = file.read_at(split["size"], split["offset"])
            if zlib.crc32(data) != split["checksum"]:
                raise ChangedWhileReadError(split["file_path"])
            yield batch.slice(index, 1).append_column(
                "content", pa.array([data], pa.binary())
            )


def _read_file_bytes(path: str) -> bytes | None:
    try:
        with _open(path) as file:
            return file.read()
    except OSError:
        return None


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped, Hadoop-style URI to an Arrow file system and a path within it."""
    scheme, authority, path = _URI.fullmatch(uri).groups("")
    filesystem, root = _file_system("s3" if scheme == "s3a" else scheme, authority)
    return filesystem, f"{root.rstrip('/')}/{path}"


@cache
def _file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
