"""End-to-end pipeline tests on synthetic documents, with one test case for each stage."""

import random

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_rows

BENCHMARK_ITEM = (
    "Which of the seven invented rivers flows uphill past the paper mill every spring?"
)


def write_documents(spark, output_dir, rows: list[tuple]) -> str:
    lang_expr = "if(doc_id % 9 = 0, NULL, 'xx') AS lang"
    docs = make_documents(spark, rows).selectExpr(
        "*", lang_expr, "bigint(length(text)) AS n_chars"
    )
    with_clashing_columns(docs).write.parquet(f"{output_dir}/documents.parquet")
    benchmark = make_df(spark, "item_id long, text string", (1, BENCHMARK_ITEM))
    benchmark.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_takes_effect_and_clean_documents_pass_unchanged(
    spark, tmp_path, tiktoken_ids
):
    rng = random.Random(9)
    clean_texts = {
        n: "\n".join(generate_text(rng, 12) for _ in range(4)) for n in range(20)
    }
    clean_texts[20] = generate_text(rng, 20_000)
    unique_line = generate_text(rng, 30)
    dirty_texts = {
        30: f"{unique_line}\n{clean_texts[1]}",
        31: clean_texts[20] + " more",
        32: f"{generate_text(rng, 30)} {BENCHMARK_ITEM}",
    }
    corpus_dir = write_documents(
        spark, tmp_path, [*clean_texts.items(), *dirty_texts.items(), *EDGE_CASE_ROWS]
    )

    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)
    assert {(row.score, row.key, row.doc) for row in rows} == {("mine",) * 3}
    actual = {
        r.doc_id: (r.token_ids, r.n_chars)
        for r in rows
        if r.doc_id in clean_texts | dirty_texts
    }
    expected = clean_texts | {30: unique_line}
    assert actual == {
        n: (tiktoken_ids(text), len(text)) for n, text in expected.items()
    }
    edge_case_ids = sorted(str(row.doc_id) for row in rows if row.doc_id not in actual)
    assert edge_case_ids == ["-7", "905", "906", "907", "908", "909", "909", "None"]


def test_every_stage_handles_empty_input(spark, tmp_path):
    corpus_dir = write_documents(spark, tmp_path, [])
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = [stage(spark, docs, corpus_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])


def test_language_filter_keeps_texts_with_letters_when_all_labels_are_null(spark):
    texts = make_documents(spark, [(1, "é"), (2, "42"), (3, None)])
    docs = texts.selectExpr("*", "string(NULL) AS lang")
    assert collect_rows(
        corpus_pipeline.filter_by_language(spark, docs, ""), "doc_id"
    ) == [(1,)]
