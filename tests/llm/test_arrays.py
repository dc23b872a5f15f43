"""Tests for the NumPy and SQL helpers for ragged arrays."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import ragged, spans
from strata.llm.bloom import build_bloom_filter
from strata.llm.words import Words, shingle_hashes
from tests.support import make_df


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9é漢 _-\n\x00"), max_size=6))
def test_words_match_regex_and_hash_consistently(texts):
    expected = [
        re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.replace("Z", "z"))
        for text in texts
    ]
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = words.take(np.arange(len(words))).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_stem_and_shingle_hashes_ignore_surrounding_text():
    words = Words(pa.array(["planting planted plain planting planted"]))
    stem_hashes = words.hashes(stem=5)
    bigram_hashes = shingle_hashes(words.hashes(), 2)
    assert stem_hashes[0] == stem_hashes[1] != stem_hashes[2]
    assert bigram_hashes[0] == bigram_hashes[3] != bigram_hashes[1]


def test_batch_slices_preserve_boundaries_and_isolate_oversized_sequences():
    offsets = ragged.lengths_to_offsets(np.array([2, 2, 9, 0, 3, 1]))
    assert list(ragged.iter_batch_slices(offsets, 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]


def test_exclusive_prefix_sums_carry_across_blocks(spark):
    arrays = [[], [5], list(range(4)), list(range(11))]
    df = make_df(spark, "numbers array<int>", *zip(arrays))
    actual = df.selectExpr(spans.exclusive_prefix_sums("numbers", block=4)).collect()
    assert [row[0] for row in actual] == [
        [0, *accumulate(numbers)][:-1] for numbers in arrays
    ]


def test_merges_adjacent_spans_and_excludes_covered_elements(spark):
    merged_df = spark.sql(f"SELECT {spans.merge_spans('array(8, 0, 2, 5)', 2)} AS runs")
    merged_spans, remaining = merged_df.selectExpr(
        "runs", spans.exclude_spans("sequence(0, 9)", "runs")
    ).first()
    assert (list(map(tuple, merged_spans)), remaining) == (
        [(0, 4), (5, 7), (8, 10)],
        [4, 7],
    )


def test_bloom_filter_has_no_false_negatives_and_respects_max_bytes(spark):
    members_df = spark.range(2000).selectExpr("xxhash64(id) AS value")
    members = members_df.toArrow()["value"].to_numpy()
    non_members = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    default_filter = build_bloom_filter(members_df, "value")
    capped_filter = build_bloom_filter(members_df, "value", max_bytes=64)
    assert len(default_filter.find(members)) == len(capped_filter.find(members)) == 2000
    assert (
        len(default_filter.find(non_members)) < 100
        and capped_filter.blocks.nbytes == 64
    )
