"""Sample documents and test helpers. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

LONG_TEXT = " ".join(f"word{n % 977}" + "\n" * (n % 13 == 0) for n in range(40_000))

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n "),
    (904, "12345 !!!"),
    (905, "naïve ΟΔΟΣ İstanbul 漢字 \U0001f642 a b\x00c <|endoftext|>"),
    (906, LONG_TEXT),
    (907, "x" * 20_000),
    (908, "a row that comes twice"),
    (908, "a row that comes twice"),
    (909, "one text of a shared id"),
    (909, "and quite another with it"),
    (None, "a text without any id"),
    (None, None),
    (-7, "below zero"),
]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "key doc score lang_pred threshold flagged label removed line hash fingerprint root copy tie "
    "component_id n_words spans token_ids personal_data shard start code rank _slice _text l r a.b"
).split()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return make_df(spark, "doc_id long, text string", *rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically for comparison, supporting mixed types and nulls."""
    return sorted(map(tuple, rows), key=repr)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta ke mi no ru sha ben ol"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def has_python_udf(plan: str) -> bool:
    return any(operator in plan for operator in ("EvalPython", "InArrow", "InPandas"))
