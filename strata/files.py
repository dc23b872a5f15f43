"""Folder operations on any file system that Spark can write to."""

import json

from pyspark.sql import SparkSession

# NUL cannot appear in a path, so it is a safe delimiter.
SEPARATOR = "\0"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._path(path)).toString()

    def children(self, folder: str, hidden: bool = False) -> dict[str, str]:
        """Map a folder's entry names to paths. A file lists itself; a missing folder is empty.

        Names that Spark ignores (leading dot or underscore) are included only if ``hidden`` is set.
        """
        if not self.exists(folder):
            return {}
        jvm_paths = self._as_sequence(
            self._paths_of(self._system.listStatus(self._path(folder)))
        )
        # Fetch the listing from the JVM as one string to avoid three Py4J calls per entry.
        paths = sorted(filter(None, jvm_paths.mkString(SEPARATOR).split(SEPARATOR)))
        paths_by_name = {path.rpartition("/")[2]: path for path in paths}
        return {
            name: path
            for name, path in paths_by_name.items()
            if hidden or "=" in name or not name.startswith((".", "_"))
        }

    def read_json(self, path: str) -> dict:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: dict) -> None:
        self.write_bytes(path, json.dumps(content).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def make(self, folder: str) -> None:
        """Create a folder owned by this instance; fails if it exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._system.mkdirs(self._path(folder))
        self._own.add(folder)

    def make_temporary(self, folder: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        self.make(folder)
        self._system.deleteOnExit(self._path(folder))

    def publish(self, staging_dir: str, target_dir: str) -> None:
        """Atomically rename an owned staging folder to its final path; fails if that exists."""
        self._own.remove(staging_dir)
        available = not self.exists(target_dir)
        renamed = available and self._system.rename(
            self._path(staging_dir), self._path(target_dir)
        )
        # If the target was created concurrently, the rename moves the staging folder inside it.
        if not renamed or self.exists(f"{target_dir}/{staging_dir.rpartition('/')[2]}"):
            raise FileExistsError(
                f"Could not publish {target_dir}; is another run active?"
            )
        self._own.add(target_dir)

    def owns(self, folder: str) -> bool:
        """Return whether this instance created the folder."""
        return folder in self._own

    def remove_own(self, folder: str, subpath: str = "") -> None:
        """Delete a folder, or ``subpath`` within it; fails unless this instance owns the folder."""
        if not self.owns(folder):
            raise PermissionError(f"{folder} wasn't made in this run")
        path = self._path(f"{folder}/{subpath}")
        self._system.delete(path, True)
        if not subpath:
            self._own.remove(folder)
            self._system.cancelDeleteOnExit(path)
