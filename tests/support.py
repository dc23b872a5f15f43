"""Helpers for building small inputs and comparing results."""

import math
import threading
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from strata.files import HadoopFileSystem
from strata.functions.sql import to_ddl
from strata.lake import Lake
from strata.operators.frames import summary_frame
from strata.sources.schemas import FILES, PARTNER_TABLES, RAW_TABLES, RawTable


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return summary_frame(spark, rows, schema)


def raw(spark: SparkSession, table: RawTable, *rows: Mapping[str, object]) -> DataFrame:
    """Build a raw table DataFrame from partial rows, parsing timestamp and decimal strings."""

    def cast_value(value: object, dtype: str) -> object:
        if value is not None and dtype == "timestamp":
            return at(value)
        return (
            Decimal(value)
            if value is not None and dtype.startswith("decimal")
            else value
        )

    columns = table.landed_columns
    records = [{"loaded_at": "2018-05-19", **row} for row in rows]
    assert all(row.keys() <= columns.keys() for row in records)
    values = [
        [cast_value(row.get(name), dtype) for name, dtype in columns.items()]
        for row in records
    ]
    return summary_frame(spark, values, to_ddl(columns))


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps normalized to UTC."""

    def normalize(value: object) -> object:
        if isinstance(value, datetime):
            return (
                value.astimezone(timezone.utc)
                if value.tzinfo
                else at(value.isoformat())
            )
        return value

    def sort_key(row: tuple) -> list:
        floats_last = sorted(zip(is_float, range(len(row)), row))
        return [
            (v is not None, repr(v) if _is_unsortable(v) else v)
            for _, _, v in floats_last
        ]

    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    columns = [
        [normalize(value) for value in column.to_pylist()] for column in table.columns
    ]
    return sorted(zip(*columns), key=sort_key)


def _is_unsortable(value: object) -> bool:
    return value is None or isinstance(value, list | dict | float)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, optionally selecting column expressions, sorted with nulls first."""
    return _to_sorted_tuples((df.selectExpr(*columns) if columns else df).toArrow())


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_df_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert actual.dtypes == expected.dtypes
    _assert_same_rows(collect_rows(actual), collect_rows(expected))


def connect_duckdb(
    folder: str, tables: Iterable[RawTable] = (*RAW_TABLES, *PARTNER_TABLES, FILES)
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the folder's raw tables registered as views."""
    connection = duckdb.connect()
    for table in tables:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql).to_arrow_table()
    assert actual.columns == expected.column_names, (
        actual.columns,
        expected.column_names,
    )
    _assert_same_rows(collect_rows(actual), _to_sorted_tuples(expected))


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Map every file under a local folder to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def reopen_lake(lake: Lake, buckets: int | None = None) -> Lake:
    """Reopen the lake from persisted state only, as a new application would."""
    options = {"database": lake.database, "session_views": lake.session_views}
    return Lake(lake.spark, lake.root, buckets or lake.buckets, **options)


@contextmanager
def crash_before_publishing(folder: str) -> Iterator[None]:
    """Inject a failure just before publishing under ``folder`` and expect the block to raise."""
    original_publish = HadoopFileSystem.publish

    def failing_publish(fs: HadoopFileSystem, draft: str, target: str) -> None:
        if f"/{folder}/" in target:
            raise OSError("staged crash")
        original_publish(fs, draft, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(HadoopFileSystem, "publish", failing_publish)
        yield


@contextmanager
def override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Override the Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` is collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def capture_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as Parquet within the block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer: DataFrameWriter, *args: object, **options: object) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        yield plans


@contextmanager
def capture_read_paths() -> Iterator[list[str]]:
    """Capture every Parquet path read within the block."""
    original_read = DataFrameReader.parquet
    read_paths = []

    def read_spy(reader: DataFrameReader, *paths: str, **options: object) -> DataFrame:
        read_paths.extend(paths)
        return original_read(reader, *paths, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", read_spy)
        yield read_paths


@contextmanager
def simulate_shuffle_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister each shuffle's map output once to simulate executor loss."""
    sc = spark.sparkContext._jsc.sc()
    lost_ids = set()
    done = threading.Event()
    tracker = sc.env().mapOutputTracker()
    first_id = sc.newShuffleId()

    def unregister_outputs():
        while not done.wait(0.005):
            for shuffle_id in (
                set(range(first_id, max(lost_ids, default=first_id) + 16)) - lost_ids
            ):
                if tracker.getNumAvailableOutputs(shuffle_id):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(unregister_outputs)
        try:
            yield lost_ids
        finally:
            done.set()
    future.result()


@contextmanager
def assert_max_shuffle_bytes(spark: SparkSession, max_bytes: float) -> Iterator[None]:
    """Assert that the block writes at most ``max_bytes`` of shuffle data."""
    sc = spark.sparkContext._jsc.sc()
    local_dirs = list(sc.env().blockManager().diskBlockManager().localDirsString())
    first_id = sc.newShuffleId()
    sizes = {}
    done = threading.Event()

    def record_sizes():
        for path in (
            path
            for folder in local_dirs
            for path in Path(folder).rglob("shuffle_*.data")
        ):
            if int(path.name.split("_")[1]) > first_id:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size

    # Poll because Spark may clean up a completed shuffle's files before the block exits.
    def poll_sizes():
        while not done.wait(0.02):
            record_sizes()
        record_sizes()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(poll_sizes)
        try:
            with override_spark_conf(
                spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            ):
                yield
        finally:
            done.set()
    future.result()
    shuffle_bytes = sum(sizes.values())
    assert (
        shuffle_bytes <= max_bytes
    ), f"{shuffle_bytes} bytes were shuffled, more than {max_bytes}"
