"""Test binary-quantized nearest neighbour search against brute-force inner products."""

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import queries
from strata.llm.neighbours import (
    CONFIDENCE,
    IndexBlock,
    build_index,
    nearest_neighbours,
)
from tests.llm.samples import read_rows, with_clashing_columns
from tests.support import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows: list[tuple], query_ids, k: int) -> list[tuple]:
    ids = np.array([n for n, _ in rows])
    vectors = np.array([v for _, v in rows], np.float64)
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_k = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[n], scores[n]) for rank, n in enumerate(top_k, start=1)
        ]
    return neighbours


def recall(actual: list, expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved, asserting that their scores are correct."""
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in scores]
    assert len(actual) == len(expected)
    assert [r.score for r in hits] == pytest.approx(
        [scores[r[0], r[2]] for r in hits], 1e-12
    )
    return len(hits) / len(expected)


@pytest.fixture(scope="module")
def uneven() -> list[tuple]:
    """Return (id, vector) rows with varying norms and a non-zero mean."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 48)) * rng.uniform(0.3, 2, (3000, 1)) + 0.5
    return list(enumerate(vectors.astype(np.float32).tolist()))


@pytest.fixture(scope="module")
def index(spark, uneven):
    return build_index(make_df(spark, VECTORS_SCHEMA, *uneven))


def test_estimates_are_unbiased_and_error_bounds_prune_most_candidates(index, uneven):
    block = IndexBlock(index.rows.toArrow(), index.quantizer)
    vectors = np.array([vector for _, vector in uneven])
    estimates, errors = block.estimate(vectors[:50])
    z_scores = (estimates - vectors[:50] @ vectors.T) / errors
    assert abs(z_scores.mean()) < 0.05 and np.mean(np.abs(z_scores) > CONFIDENCE) < 0.02
    query_indices, _ = block.candidates(np.arange(50), vectors[:50], 10, CONFIDENCE)
    assert len(query_indices) < 0.05 * 50 * len(vectors)
    assert (
        len(index.quantizer.encode(pa.array([uneven[0][1]]))[0]["signs"].as_py()) == 32
    )


def test_recall_holds_across_many_blocks(spark, index, uneven):
    queries_df = make_df(spark, VECTORS_SCHEMA, *uneven[::4])
    actual = nearest_neighbours(index, queries_df, 10, block_rows=500).collect()
    assert recall(actual, brute_force(uneven, range(0, 3000, 4), 10)) > 0.99


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, uneven):
    rows = [(n, [3.0] * 48 if n % 3 == 0 else vector) for n, vector in uneven[:600]]
    vectors = make_df(spark, VECTORS_SCHEMA, *rows)
    neighbours_df = nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id = 6"), 4, block_rows=100
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 3, 9, 12]


def test_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (-3, [-1.0, 3e38])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [1.0, 9.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors = with_clashing_columns(make_df(spark, VECTORS_SCHEMA, *rows))
    actual = nearest_neighbours(build_index(vectors), vectors, 20).collect()
    float32_rows = [(n, np.float32(vector)) for n, vector in valid_rows]
    assert sorted(map(tuple, actual)) == brute_force(float32_rows, [-3, 1, 2], 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    vectors = make_df(spark, VECTORS_SCHEMA, *rows)
    assert nearest_neighbours(build_index(vectors), vectors, 3).collect() == []


def test_recall_on_sample_embeddings(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    rows = read_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force(rows, [n for n, _ in rows if n % 20 == 0], 20)
    assert (
        recall(queries.inner_product_neighbours(spark, corpus_dir).collect(), expected)
        > 0.99
    )
