"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strata.llm.covering import MAX_BUCKET_SIZE, find_hamming_edges
from strata.llm.documents import KEY, TEXT, with_doc_key
from strata.llm.workers import batch_udf
from strata.operators.components import connected_components
from strata.operators.frames import aggregate, with_columns
from strata.operators.skew import skew_aware_lookup
from strata.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's doc_id, 64-bit ``fingerprint`` and near-duplicate ``component_id``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it
    is set in more than half of the XXH64 shingle hashes; ties give 0. A text with too few words
    forms a single shingle, and null or blank text has fingerprint 0. Documents are connected if
    their Hamming distance is at most ``max_distance``, with no false negatives. The id of a
    connected component is its smallest doc_id.

    Rows with a null id are clustered normally; ``component_id`` is null only if all its ids are.
    Duplicate rows are preserved, a shared id doesn't create an edge, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    clusters = materialize(
        _cluster_fingerprints(fingerprints, max_distance, max_bucket_size)
    )
    component_ids = aggregate(clusters, ["root"], component_id="min(first.doc_id)")
    components = skew_aware_lookup(clusters, component_ids, "root", ["fingerprint"])
    labelled = skew_aware_lookup(
        fingerprints, components.drop("root", "first"), "fingerprint", ["key"]
    )
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the hash of
    the text, then by the hash of the whole row.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, max_bucket_size
    )
    canonical_keys = aggregate(clusters, ["root"], key="min(first)").select("key")
    # Each task drops duplicate rows before the shuffle, and the join reuses that partitioning.
    rows = with_columns(with_doc_key(docs), tie="xxhash64(CAST(doc AS string))")
    ranked = with_columns(
        rows, copy="row_number() OVER (PARTITION BY key ORDER BY tie)"
    )
    return (
        ranked.filter("copy = 1")
        .join(canonical_keys, "key", "left_semi")
        .select("doc.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([fingerprint(text, shingle_words) for text in encoded], pa.int64())


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    simhash_udf = batch_udf(docs.sparkSession, fingerprint_fn, "long")
    key_col = expr(KEY).alias("key")
    fingerprint_col = simhash_udf(expr(TEXT)).alias("fingerprint")
    return materialize(docs.select(key_col, fingerprint_col))


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document key and component ``root``.

    Fingerprints are deduplicated before the search, so exact duplicates don't add to its cost.
    """
    distinct = materialize(aggregate(fingerprints, ["fingerprint"], first="min(key)"))
    edges = find_hamming_edges(
        distinct.select("fingerprint"), max_distance, max_bucket_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return with_columns(
        distinct.join(roots, "fingerprint", "left"), root="coalesce(root, fingerprint)"
    )
