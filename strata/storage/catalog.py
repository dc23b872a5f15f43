"""Register stored tables in the Spark SQL catalog."""

import hashlib

from pyspark.sql import SparkSession

from strata.functions.sql import to_ddl, literal, quote, quote_all
from strata.storage.layout import NULL_PARTITION
from strata.storage.tables import VersionedTable

OWNER_COMMENT = "Maintained by strata"

# Table properties: the last fully registered version, and a hash of the table's location and
# partition columns.
VERSION, PLACE = "strata.version", "strata.place"


def register(table: VersionedTable, name: str, database: str | None) -> None:
    """Register this version of ``table`` in the catalog as ``name``.

    Without a database, create a temporary view. Otherwise, maintain an external table whose
    partitions point to the current directories, so the DDL never touches data files. Only changes
    are applied, and the version is recorded last, so a retry repairs an interrupted call.
    """
    spark = table.log.spark
    if database is None:
        table.read().createOrReplaceTempView(quote(name))
        return
    qualified_name = _qualify_name(spark, name, database)
    registered_version = _create_or_alter_table(table, qualified_name)
    if registered_version == table.version:
        return

    def alter_table(clause: str) -> None:
        spark.sql(f"ALTER TABLE {qualified_name} {clause}")

    def location_clause(partition: str) -> str:
        return f"LOCATION {literal(table.location(partition))}"

    existing_partitions = {
        row.partition
        for row in spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
    }
    if new_partitions := table.partitions.keys() - existing_partitions:
        alter_table(
            "ADD "
            + " ".join(
                f"{_partition_spec(partition)} {location_clause(partition)}"
                for partition in new_partitions
            )
        )
    for partition in existing_partitions & table.written_since(
        registered_version if registered_version < table.version else 0
    ):
        alter_table(f"{_partition_spec(partition)} SET {location_clause(partition)}")
    if stale_partitions := existing_partitions - table.partitions.keys():
        alter_table("DROP " + ", ".join(map(_partition_spec, stale_partitions)))
    alter_table(f"SET TBLPROPERTIES ('{VERSION}' = '{table.version}')")
    spark.catalog.refreshTable(qualified_name)


def register_view(
    spark: SparkSession, query: str, name: str, database: str | None
) -> None:
    """Register ``query`` as a view in ``database``, or as a temporary view if none is given."""
    if database is None:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {quote(name)} AS {query}")
    else:
        spark.sql(
            f"CREATE OR REPLACE VIEW {_qualify_name(spark, name, database)} AS {query}"
        )


def _create_or_alter_table(table: VersionedTable, qualified_name: str) -> int:
    """Sync the catalog schema with ``table`` and return the currently registered version.

    Recreate the table only for changes a catalog can't apply in place, such as a new type or layout.
    """
    spark = table.log.spark
    columns = {
        name: table.columns.get(name, "int") for name in [*table.columns, *table.levels]
    }
    layout_hash = hashlib.sha256(
        "/".join([table.log.path, *table.levels]).encode()
    ).hexdigest()
    if spark.catalog.tableExists(qualified_name):
        existing_table = spark.catalog.getTable(qualified_name)
        if (existing_table.tableType, existing_table.description) != (
            "EXTERNAL",
            OWNER_COMMENT,
        ):
            raise FileExistsError(f"The name {qualified_name} belongs to another table")
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
        existing_columns = dict(spark.table(qualified_name).dtypes)
        if (
            properties.get(PLACE) == layout_hash
            and existing_columns.items() <= columns.items()
        ):
            if new_columns := {
                name: dtype
                for name, dtype in columns.items()
                if name not in existing_columns
            }:
                spark.sql(
                    f"ALTER TABLE {qualified_name} ADD COLUMNS ({to_ddl(new_columns)})"
                )
            return int(properties.get(VERSION, 0))
        spark.sql(f"DROP TABLE {qualified_name}")
    spark.sql(f"""CREATE TABLE {qualified_name} ({to_ddl(columns)}) USING parquet
        PARTITIONED BY ({quote_all(table.levels)}) LOCATION {literal(table.log.path)}
        COMMENT {literal(OWNER_COMMENT)} TBLPROPERTIES ('{PLACE}' = '{layout_hash}')""")
    return 0


def _qualify_name(spark: SparkSession, name: str, database: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    return f"{quote(database)}.{quote(name)}"


def _partition_spec(partition: str) -> str:
    pairs = (segment.split("=") for segment in partition.split("/"))
    assignments = (
        f"{quote(c)} = {literal(None if v == NULL_PARTITION else v)}" for c, v in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"
