"""Maximum inner product search using random rotation and one-bit quantization.

Follows Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound
for Approximate Nearest Neighbor Search" (2024). Each vector is centred, rotated and reduced to its
sign bits. One scalar per vector makes the inner product estimate unbiased, and another bounds its
error. Only vectors whose upper bound reaches the top exact scores are reranked exactly.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strata.llm import ragged
from strata.llm.workers import batch_udf, prepare_workers
from strata.operators.frames import aggregate, with_columns
from strata.scratch import materialize

# Lower-dimensional vectors are projected up to this size, which tightens their error bounds.
MIN_BITS = 256

# Error bound width in standard deviations; a true neighbour exceeds the bound 1 time in 160.
CONFIDENCE = 2.5

# Number of candidates scored exactly per requested neighbour before pruning by the error bounds.
INITIAL_CANDIDATE_FACTOR = 3

BLOCK_ROWS = 8192
MAX_BATCH_ELEMENTS = 1 << 20

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """The mean vector ``centre`` and a ``rotation`` with orthonormal rows and a column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: pa.ListArray) -> pa.StructArray:
        """Encode each vector as packed sign bits, a ``scale`` and the ``error`` for a unit query."""
        rotated = (_to_matrix(vectors) - self.centre) @ self.rotation
        num_bits = rotated.shape[1]
        squared_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = squared_norms / np.maximum(l1_norms, np.finfo(float).tiny)
        error = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        signs = pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary())
        return pa.StructArray.from_arrays(
            [signs, scale, error], ["signs", "scale", "error"]
        )


@dataclass(frozen=True)
class VectorIndex:
    """A quantizer, the materialized ``rows`` (vec_id, embedding, code) and their count, ``size``."""

    quantizer: Quantizer
    rows: DataFrame
    size: int


class IndexBlock:
    """A block of index rows held in memory by a single task."""

    def __init__(self, rows: pa.Table, quantizer: Quantizer):
        rows = rows.sort_by("vec_id")
        signs, scale, error = rows["code"].combine_chunks().flatten()
        bits = np.unpackbits(ragged.flatten_bytes(signs)[0]).reshape(len(rows), -1)
        self._quantizer = quantizer
        self._signs = bits.astype(np.float32) * 2 - 1
        self._scale = scale.to_numpy()
        self._error = error.to_numpy()
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"].combine_chunks())

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product and standard error bound for each query-row pair."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        rotated = (queries / norms @ self._quantizer.rotation).astype(np.float32)
        centred = (rotated @ self._signs.T) * self._scale * norms
        return (
            centred + (queries @ self._quantizer.centre)[:, None],
            norms * self._error,
        )

    def candidates(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the top-``k`` candidates left after pruning.

        A small multiple of ``k`` rows is scored exactly first to set the pruning threshold.
        """
        estimates, errors = self.estimate(queries)
        not_self = query_ids[:, None] != self._ids
        num_initial = INITIAL_CANDIDATE_FACTOR * k
        if len(self._ids) <= num_initial:
            return np.nonzero(not_self)
        upper_bounds = np.where(not_self, estimates + confidence * errors, -np.inf)
        query_idx = np.repeat(np.arange(len(queries)), num_initial)
        initial_idx = np.argpartition(upper_bounds, -num_initial, axis=1)[
            :, -num_initial:
        ].ravel()
        scores = self._scores(queries, query_idx, initial_idx).reshape(-1, num_initial)
        is_pruned = upper_bounds < np.sort(scores, axis=1)[:, -k, None]
        is_pruned[query_idx, initial_idx] = False
        return np.nonzero(not_self & ~is_pruned)

    def search(self, queries: pa.Table, k: int, confidence: float) -> pa.Table:
        """Return the top ``k`` rows in this block for each query, with exact scores."""
        results = []
        for batch in queries.to_batches(max(1, MAX_BATCH_ELEMENTS // len(self._ids))):
            query_ids = batch["vec_id"].to_numpy()
            vectors = _to_matrix(batch["embedding"])
            query_idx, row_idx = self.candidates(query_ids, vectors, k, confidence)
            scores = self._scores(vectors, query_idx, row_idx)
            top_k = np.lexsort((-scores, query_idx))[
                ragged.concat_ranges(0, np.bincount(query_idx)) < k
            ]
            columns = [
                query_ids[query_idx[top_k]],
                self._ids[row_idx[top_k]],
                scores[top_k],
            ]
            results.append(pa.record_batch(columns, schema=_RESULT_SCHEMA))
        return pa.Table.from_batches(results, _RESULT_SCHEMA)

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(row_idx))
        batch_size = max(1, MAX_BATCH_ELEMENTS // 8 // queries.shape[1])
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                queries[query_idx[batch]] * self._vectors[row_idx[batch]]
            ).sum(axis=1)
        return scores


def build_index(
    vectors: DataFrame, min_bits: int = MIN_BITS, seed: int = 0
) -> VectorIndex:
    """Build an index from the valid rows of ``vectors`` (integer vec_id, embedding).

    Rows are dropped if the id is null or the embedding is null, is all zeros, contains a null or
    non-finite value, or differs from the most common length (the larger on a tie). Duplicate ids
    keep the maximum embedding. Other columns are ignored, and empty input produces an empty index.
    """
    length_counts = aggregate(
        with_columns(_filter_valid_vectors(vectors), n="size(embedding)"),
        ["n"],
        rows="count(*)",
    )
    dimensions = aggregate(length_counts, n="max_by(n, struct(rows, n))").first().n or 1
    valid_vectors = _deduplicate_by_id(vectors, dimensions)
    coordinates = _filter_by_dimensions(vectors, dimensions).selectExpr(
        "posexplode(embedding) AS (axis, number)"
    )
    centre = np.zeros(dimensions)
    for axis, mean in aggregate(coordinates, ["axis"], mean="avg(number)").collect():
        centre[axis] = mean
    num_bits = 64 * math.ceil(max(dimensions, min_bits) / 64)
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(num_bits, dimensions))
    )
    quantizer = Quantizer(centre, basis.T)
    return_type = "struct<signs: binary, scale: double, error: double>"
    encode_udf = batch_udf(vectors.sparkSession, quantizer.encode, return_type)
    rows = materialize(valid_vectors.withColumn("code", encode_udf(col("embedding"))))
    return VectorIndex(quantizer, rows, rows.count())


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as (query_id, rank, vec_id, score).

    Queries use the same schema and validation rules as the indexed table. The row with the query's
    own id is excluded. Scores are exact double-precision inner products, with ties broken by the
    smaller id.

    Rows and queries are hash-partitioned by id into blocks of about ``block_rows``, so duplicate
    vectors don't cause skew. Each pair of blocks is one bounded unit of work.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and block_rows must be positive")
    prepare_workers(queries.sparkSession)
    quantizer = queries.sparkSession.sparkContext.broadcast(index.quantizer)

    def search_block(rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not len(rows):
            return _RESULT_SCHEMA.empty_table()
        return IndexBlock(rows, quantizer.value).search(query_rows, k, confidence)

    query_rows = materialize(_deduplicate_by_id(queries, len(index.quantizer.centre)))
    num_row_blocks, num_query_blocks = (
        n // block_rows + 1 for n in (index.size, query_rows.count())
    )
    block_id = "pmod(xxhash64(vec_id), {})".format
    all_block_ids = "explode(sequence(0L, {} - 1))".format
    rows = with_columns(
        index.rows,
        row_block=block_id(num_row_blocks),
        query_block=all_block_ids(num_query_blocks),
    )
    query_rows = with_columns(
        query_rows,
        row_block=all_block_ids(num_row_blocks),
        query_block=block_id(num_query_blocks),
    )
    group_keys = ["row_block", "query_block"]
    block_pairs = rows.groupBy(*group_keys).cogroup(query_rows.groupBy(*group_keys))
    candidates = block_pairs.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return candidates.selectExpr(
        "query_id", f"{rank} AS rank", "vec_id", "score"
    ).filter(f"rank <= {k}")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    projected = vectors.selectExpr("CAST(vec_id AS long)", "embedding")
    return projected.filter(
        f"vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND {all_finite}"
    )


def _filter_by_dimensions(vectors: DataFrame, dimensions: int) -> DataFrame:
    return _filter_valid_vectors(vectors).filter(f"size(embedding) = {dimensions}")


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    return aggregate(
        _filter_by_dimensions(vectors, dimensions),
        ["vec_id"],
        embedding="max(embedding)",
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
