"""Test corpus queries for parity with DuckDB SQL, shuffle loss recovery and label leakage."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strata.llm import queries, queries_sql
from tests.support import (
    assert_matches_sql,
    assert_df_equal,
    simulate_shuffle_loss,
    collect_rows,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
    ],
    ids=["benchmark overlap", "deduplicated lines"],
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
    assert_matches_sql(query(spark, corpus), connection, sql)


@pytest.mark.parametrize("query", [queries.stored_token_ids, queries.simhash_groups])
def test_results_are_unchanged_after_shuffle_loss(spark, data_dir, query):
    corpus_dir = str(data_dir / "sf0.001")
    with simulate_shuffle_loss(spark) as lost_outputs:
        recovered_rows = collect_rows(query(spark, corpus_dir))
    assert lost_outputs and recovered_rows == collect_rows(query(spark, corpus_dir))


@pytest.mark.parametrize(
    "query", [queries.toxicity_scores, queries.predicted_languages]
)
def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path, query):
    corpus_dir = data_dir / "sf0.001"
    for table, label_overrides in [
        ("documents", {"lang": "xx"}),
        ("labels", {"toxic": 1}),
    ]:
        original = pq.read_table(corpus_dir / f"{table}.parquet")
        rows = [
            (
                row
                if zlib.crc32(str(row["doc_id"]).encode()) % 5
                else row | label_overrides
            )
            for row in reversed(original.to_pylist())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), tmp_path / f"{table}.parquet"
        )
    results = [query(spark, str(path)) for path in (corpus_dir, tmp_path)]
    assert_df_equal(
        *(df.selectExpr("doc_id", "held_out", "round(score, 4)") for df in results)
    )
