"""Test deduplication of line windows against a sequential scan of the corpus."""

import random

import pytest

from strata.llm import queries
from strata.llm.line_dedup import dedup_lines, remove_repeated_lines
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    read_rows,
    has_python_udf,
    with_clashing_columns,
)
from tests.support import get_physical_plan, capture_write_plans, collect_rows


def brute_force(rows: list[tuple], window_size: int = 3) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, duplicate_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window_text = "\n".join(lines[start : start + window_size])
            if window_text in seen and window_text.strip():
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window_text)
        deduped_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in duplicate_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(duplicate_indices),
        )
    return sort_rows(map(results.get, rows))


@pytest.mark.parametrize("window", [1, 3])
def test_overlapping_duplicates_match_brute_force(spark, window):
    rng = random.Random(2)
    lines = ["", " ", "a", "b", "ab", "c\r", "é"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(150)
    ] + EDGE_CASE_ROWS
    deduped_df = dedup_lines(with_clashing_columns(make_documents(spark, rows)), window)
    assert sort_rows(deduped_df.drop("removed").collect()) == brute_force(rows, window)


def test_keeps_first_occurrence_of_shared_passage_without_python_udf(spark):
    rows = [(n, f"own {n}\nx\ny\nz\nend {n}") for n in range(3, 600)] + [
        (None, "x\ny\nz")
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).selectExpr(
        "*", "-1L AS n_chars"
    )
    with capture_write_plans() as plans:
        deduped_df = remove_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes and not any(
        map(has_python_udf, [get_physical_plan(deduped_df), *plans])
    )
    shortened_rows = [
        (n, text := f"own {n}\nend {n}", len(text)) for n in range(4, 600)
    ]
    expected = [(None, "", 0), (*rows[0], -1), *shortened_rows]
    assert collect_rows(deduped_df, "doc_id", "text", "n_chars") == expected


def test_deduplicates_passage_across_documents_with_same_id(spark):
    actual = dedup_lines(
        make_documents(spark, [(1, "a\nx\ny\nz"), (1, "b\nx\ny\nz")])
    ).collect()
    assert sorted([tuple(span) for span in row.removed] for row in actual) == [
        [],
        [(1, 4)],
    ]


def test_handles_long_document_with_many_duplicates(spark):
    text = "\n".join(f"own {n}\nx\ny\nz" for n in range(30_000))
    (row,) = dedup_lines(make_documents(spark, [(1, text)])).collect()
    assert [row[:4]] == brute_force([(1, text)]) and len(row.removed) == 29_999


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []


def test_deduplicated_lines_query_matches_brute_force(spark, corpus):
    expected = brute_force(read_rows(corpus, "documents", "doc_id", "text"))
    assert any(row[-1] for row in expected)
    assert sort_rows(queries.deduplicated_lines(spark, corpus).collect()) == expected
