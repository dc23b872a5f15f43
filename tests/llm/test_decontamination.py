"""Test the prefix-filtered join against a brute-force comparison of all windows and positions."""

import hashlib
import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from strata.llm import queries
from strata.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    read_rows,
    with_clashing_columns,
)
from tests.support import make_df

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(
    rows: list[tuple], items: list[tuple], config: MatchConfig
) -> list[tuple]:
    window_index = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = split_words(text)
        length = min(len(words), config.window_words)
        for start in range(len(words) - length + 1 if words else 0):
            window_index[length][words[start : start + length]].add(item_id)

    def meets_containment(window: tuple, candidate: tuple) -> bool:
        width = min(config.shingle_words, len(window))
        positions = range(len(window) - width + 1)
        n_shared = sum(
            window[i : i + width] == candidate[i : i + width] for i in positions
        )
        return n_shared >= math.ceil(Fraction(str(config.containment)) * len(positions))

    def match_document(doc_id: int, text: str | None) -> tuple:
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for length, windows in window_index.items():
            for start in range(len(words) - length + 1):
                candidate = words[start : start + length]
                for window in (
                    windows.keys() & {candidate} if config.containment == 1 else windows
                ):
                    if meets_containment(window, candidate):
                        hit_positions.update(range(start, start + length))
                        item_ids |= windows[window]
        return (
            doc_id,
            len(words),
            len(hit_positions),
            sorted(hit_positions),
            sorted(item_ids - {None}),
        )

    return sort_rows(match_document(*row) for row in rows)


def collect_contamination(
    spark, rows: list[tuple], items: list[tuple], config: MatchConfig
) -> list[tuple]:
    input_dfs = map(
        with_clashing_columns,
        [make_documents(spark, rows), make_df(spark, ITEMS_SCHEMA, *items)],
    )
    return sort_rows(
        (
            doc_id,
            n_words,
            n_hit,
            [pos for span in spans for pos in range(*span)],
            item_ids,
        )
        for doc_id, n_words, n_hit, spans, item_ids in find_contamination(
            *input_dfs, config
        ).collect()
    )


@pytest.mark.parametrize(
    "rule",
    [
        MatchConfig(),
        MatchConfig(8, 2, containment=0.7),
        MatchConfig(7, 3, filter_bytes=8),
    ],
)
def test_small_vocabulary_texts_match_brute_force(spark, rule):
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "é"], k=n_words))

    items = list(enumerate(map(make_text, [4, 6, 9, 10, 11, 25, 30])))
    rows = [(n, make_text(rng.randrange(60))) for n in range(80)]
    rows += [
        (100 + n, f"{make_text(n % 3)} {item} {make_text(n % 2)}") for n, item in items
    ]
    assert collect_contamination(spark, rows, items, rule) == brute_force(
        rows, items, rule
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, LONG_TEXT[-90:]),
        (2, "Comes, TWICE!"),
        (2, "Comes, TWICE!"),
        (10, "comes twice"),
        (None, "another"),
        (3, None),
        (4, "?!"),
        (5, "οδος"),
        (6, "any id below zero"),
    ]
    expected = brute_force(EDGE_CASE_ROWS, items, MatchConfig())
    assert (
        collect_contamination(spark, EDGE_CASE_ROWS, items, MatchConfig()) == expected
    )
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    decontaminated_df = drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, *items))
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in (906, 908) and "another" not in str(row)
    ]
    assert decontaminated_df.dtypes == docs.dtypes
    assert sort_rows(decontaminated_df.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )


def test_empty_corpus_or_benchmark_has_no_hits(spark):
    assert collect_contamination(spark, [], [(1, "an item")], MatchConfig()) == []
    assert collect_contamination(spark, [(1, "a text")], [], MatchConfig()) == [
        (1, 2, 0, [], [])
    ]


def test_benchmark_overlap_query_matches_brute_force(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    items = read_rows(corpus, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, n_hit, _, item_ids in brute_force(rows, items, MatchConfig()):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert sort_rows(queries.benchmark_overlap(spark, corpus).collect()) == sort_rows(
        expected
    )
