"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from strata.llm import queries
from strata.llm.covering import covering_masks, find_hamming_edges
from strata.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    read_rows,
    with_clashing_columns,
)
from tests.support import make_df, get_physical_plan, override_spark_conf

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[n : n + 3] for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join(str(int(2 * b.count("1") > len(b))) for b in zip(*hashes)), 2
    )


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(fingerprints: set[int], radius: int):
    pairs = combinations(fingerprints, 2)
    return ((a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius)


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprint_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in fingerprint_rows}
    groups = find_connected_components(fingerprints, find_close_pairs(fingerprints, 2))
    rows_with_ids = [
        (doc_id, value) for doc_id, value in fingerprint_rows if doc_id is not None
    ]
    return sort_rows(
        (
            doc_id,
            value,
            min(
                (n for n, other in rows_with_ids if other in groups[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprint_rows
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_bits in (0, covering_masks(max(radius, 1))[0]):
        masks = covering_masks(radius, fixed_bits)
        assert len(masks) == 2 ** (radius + 1) - 1
        assert all(
            mask & fixed_bits == fixed_bits != mask and -(2**63) <= mask < 2**63
            for mask in masks
        )
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        assert all(
            any(not m & sum(bits) for m in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("radius, limit", [(2, 512), (2, 8), (3, 64)])
def test_hamming_edges_preserve_connectivity_with_skewed_buckets(spark, radius, limit):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(500)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    edges = find_hamming_edges(
        make_df(spark, "fingerprint long", *zip(fingerprints)), radius, limit
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, radius)
    )
    assert all(node > root for node, root in edges)


def test_large_shingle_counts_do_not_overflow():
    assert fingerprint(b"ho " * 70_000) == fingerprint(b"HO\tho\nho")


def test_handles_edge_case_rows_and_large_duplicate_group(spark):
    rows = EDGE_CASE_ROWS + [
        (5, LONG_TEXT + " more"),
        (6, "two words"),
        (7, "a tie of four"),
    ]
    rows += [(n, "the very same text") for n in range(100, 400)] + [
        (None, "The very same text")
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    expected = brute_force(rows)
    actual = near_duplicate_groups(docs).collect()
    assert (
        sort_rows((n, value & UINT64_MASK, group) for n, value, group in actual)
        == expected
    )

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected_ids = [None, -7, 5, 6, 7, 100, 901, 904, 905, 907, 908, 909, 909]
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )


def test_drop_near_duplicates_shuffles_text_only_once(spark):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            drop_near_duplicates(make_documents(spark, [(1, "a"), (2, "a")]))
        )
    assert plan[: plan.index("Scan")].count("Exchange") == 1


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, corpus):
    reference_rows = brute_force(read_rows(corpus, "documents", "doc_id", "text"))
    expected = sort_rows(
        (doc_id, f"{value:016x}", group) for doc_id, value, group in reference_rows
    )
    assert sort_rows(queries.simhash_groups(spark, corpus).collect()) == expected
