"""Directory layout and table access for a data lake."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from strata.files import HadoopFileSystem
from strata.operators.frames import empty_frame
from strata.plans.gold import GoldTable
from strata.plans.silver import SilverTable
from strata.sources.schemas import RawTable
from strata.storage.batches import Batch, BatchLog
from strata.storage.feeds import ChangeFeedLog
from strata.storage.layout import Layout
from strata.storage.loads import loads_after
from strata.storage.manifest import Manifest
from strata.storage.tables import VersionedTable


class Lake:
    """Entry point to all state stored under ``root``. Only one run may write at a time.

    ``buckets`` is the target number of hash buckets per table; by default existing tables keep
    their bucket count and new ones get 32. Silver and Gold tables are registered in the catalog
    under ``database`` and their replicas under ``<database>_warehouse``. Without a database, Gold
    tables are exposed as session views unless ``session_views`` is False. ``bronze_folders`` maps
    the names of externally managed Bronze tables to their paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        database: str | None = None,
        bronze_folders: Mapping[str, str] | None = None,
        session_views: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.database = database
        self.bronze_folders = bronze_folders or {}
        self.session_views = session_views
        self.files = HadoopFileSystem(spark, self.root)
        self.feeds = ChangeFeedLog(self.log("feeds"))
        self.runs = self.log("runs")

    def log(self, relative_path: str) -> BatchLog:
        """Return the append-only batch log at ``relative_path``."""
        return BatchLog(self.spark, self.files, f"{self.root}/{relative_path}")

    def table(
        self,
        relative_path: str,
        layout: Layout,
        version: int | None = None,
        columns: Mapping[str, str] | None = None,
        control: str | None = None,
    ) -> VersionedTable:
        """Return the table at ``relative_path``.

        Until its first write, the table is empty and uses ``columns`` as its schema.
        """
        log = self.log(relative_path)
        batch = log.last() if version is None else log.get(version)
        return VersionedTable(log, layout, batch, columns or {}, self.buckets, control)

    def bronze(self, table_name: str) -> BatchLog:
        """Return the log of Bronze loads for a raw table."""
        if folder := self.bronze_folders.get(table_name):
            return BatchLog(self.spark, HadoopFileSystem(self.spark, folder), folder)
        return self.log(f"bronze/{table_name}")

    def manifest(self, table: SilverTable) -> Manifest:
        """Return the manifest of keys changed by a Silver table's completed runs."""
        log = self.log(f"manifest/table_name={table.name}")
        key_schema = {name: table.columns[name] for name in table.keys}
        parent_schema = (
            {table.parent: table.columns[table.parent]} if table.parent else {}
        )
        return Manifest(log, log.last(), key_schema, parent_schema)

    def silver(
        self, table: SilverTable, manifest: Manifest | None = None
    ) -> VersionedTable:
        """Return a Silver table at the latest version recorded in its manifest."""
        version = (manifest or self.manifest(table)).table_version
        return self.table(
            f"silver/{table.name}", table.layout, version, table.stored_columns
        )

    def gold(self, table: GoldTable, run: Batch | None = None) -> VersionedTable:
        """Return a Gold table as of a completed run (the latest by default)."""
        version = self.feeds.state(table.name, run).get("version", 0)
        return self.table(
            f"gold/{table.name}", table.layout, version, control=table.control
        )

    def warehouse(self, table: SilverTable | GoldTable) -> VersionedTable:
        """Return the warehouse replica of a Silver or Gold table."""
        control = table.control if isinstance(table, GoldTable) else None
        return self.table(f"warehouse/{table.name}", table.layout, control=control)

    def read(self, table: RawTable | SilverTable | GoldTable) -> DataFrame:
        """Read the published rows of a Bronze, Silver or Gold table."""
        if isinstance(table, GoldTable):
            return self.gold(table).read()
        if isinstance(table, SilverTable):
            return self.silver(table).read()
        loads = loads_after(self.bronze(table.name), position={})
        return loads.read() if loads else empty_frame(self.spark, table.landed_columns)
