"""SQL expressions and helpers shared by all operators on document tables."""

from pyspark.sql import DataFrame, SparkSession

# Treat null text as empty and convert invalid UTF-8 bytes to replacement characters.
TEXT = "coalesce(make_valid_utf8(CAST(text AS string)), '')"

# Identifies and orders documents even with duplicate or null ids: by id (nulls last), then by text
# hash. Rows that match on both are the same document. The cast gives a computed key exactly the
# type of a stored key; otherwise a join between them couldn't reuse an earlier shuffle.
KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"
KEY = f"CAST(struct(doc_id IS NULL, doc_id, xxhash64(text)) AS {KEY_TYPE})"

# A deterministic 20% holdout of ids, excluded from all training and reserved for evaluation.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add a ``key`` and nest the original columns in a ``doc`` struct to avoid name collisions."""
    return docs.selectExpr(f"{KEY} AS key", "struct(*) AS doc")
