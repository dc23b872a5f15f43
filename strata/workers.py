"""Distribute this library to Spark's Python workers."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from strata.files import HadoopFileSystem
from strata.scratch import ScratchDir

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to all current and future executors, once per application."""
    package_dir = Path(__file__).parent
    # If the package isn't a directory, it came from --py-files and is already on the executors.
    if package_dir.is_dir() and spark.sparkContext not in _contexts_with_library:
        archive_path = f"{ScratchDir(spark).folder}/strata-{uuid.uuid4().hex}.zip"
        HadoopFileSystem(spark, archive_path).write_bytes(
            archive_path, _zip_package(package_dir)
        )
        spark.sparkContext.addPyFile(archive_path)
        _contexts_with_library.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted([*package_dir.rglob("*.py"), *package_dir.rglob("*.toml")]):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
