"""Link all 64-bit fingerprints within a Hamming distance using covering LSH.

Follows Pagh, "Locality-sensitive Hashing without False Negatives" (2016). For a radius r, each bit
position is assigned a non-zero vector of r + 1 bits, and each non-zero vector v defines a mask of
the positions whose vector has an odd dot product with v. The vectors of any r positions span a
proper subspace, so some v is orthogonal to all of them. Its mask clears every differing bit, so
the pair hashes to the same bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline

from strata.llm import ragged
from strata.llm.workers import batch_udf
from strata.operators.frames import aggregate, with_columns, summary_frame, union_all
from strata.operators.skew import skew_aware_lookup
from strata.scratch import materialize

MAX_BUCKET_SIZE = 512
MAX_RADIUS = 6


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return a covering family of signed 64-bit masks that all include ``fixed_mask``.

    For any ``radius`` of the remaining bits, at least one mask excludes them all.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    # Unit vectors come first, so with more than ``radius`` free bits every mask gains at least one.
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    masks = (
        sum((vec & v).bit_count() % 2 << bit for bit, vec in bit_vectors)
        for v in vectors
    )
    return [fixed_mask | (mask - (mask >> 63 << 64)) for mask in masks]


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges that connect all fingerprints within Hamming distance ``radius``.

    Each edge points from a ``node`` to a smaller ``root``. The input's ``fingerprint`` values must
    be distinct. Fingerprints that are equal under a mask form a bucket. A bucket of up to
    ``bucket_limit`` members is searched directly and yields fewer edges than it has members.
    Larger buckets are split by covering masks over their remaining free bits, which also has no
    false negatives. Each split halves the free bits, so the loop terminates after a few levels.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 1 << radius:
        raise ValueError(
            f"The radius must be 0 to {MAX_RADIUS} and the limit at least 2**radius"
        )
    spark = fingerprints.sparkSession
    edges_udf = batch_udf(
        spark,
        partial(_spanning_edges, radius=radius),
        "array<struct<node: long, root: long>>",
    )
    pending, masks, bucket_dfs = with_columns(fingerprints, fixed="0L"), [0], []
    while masks:
        # The size of the mask family depends on the radius and the level, not on the data.
        family = [
            (fixed, mask) for fixed in masks for mask in covering_masks(radius, fixed)
        ]
        family = broadcast(summary_frame(spark, family, "fixed long, mask long"))
        bucketed = pending.join(family, "fixed").selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS bucket"
        )
        # Deduplicate after the first level: different parent masks can produce the same mask.
        small, pending, masks = _split_by_bucket_size(
            bucketed.distinct() if bucket_dfs else bucketed, bucket_limit
        )
        bucket_dfs.append(
            aggregate(small, ["mask", "bucket"], members="collect_list(fingerprint)")
        )
    candidates = (
        union_all(bucket_dfs)
        .filter("size(members) > 1")
        .select("members")
        .hint("rebalance")
    )
    return candidates.select(inline(edges_udf(col("members")))).distinct()


def _split_by_bucket_size(
    bucketed: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the rows in small buckets, the rows in oversized buckets, and the latter's masks."""
    sizes = aggregate(bucketed, ["mask", "bucket"], size="count(*)")
    oversized = materialize(sizes.filter(f"size > {limit}"))
    masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    if not masks:
        return bucketed, bucketed.limit(0), masks
    masks_by_bucket = aggregate(oversized, ["bucket"], masks="collect_list(mask)")
    flagged = skew_aware_lookup(bucketed, masks_by_bucket, "bucket", ["fingerprint"])
    flagged = with_columns(
        flagged, crowded="coalesce(array_contains(masks, mask), false)"
    ).drop("masks")
    flagged = materialize(flagged)
    oversized_rows = flagged.filter("crowded").selectExpr(
        "fingerprint", "mask AS fixed"
    )
    return flagged.filter("NOT crowded"), oversized_rows, masks


def _spanning_edges(buckets: pa.ListArray, radius: int) -> pa.ListArray:
    """Link each member of a bucket to the smallest member of its component within that bucket."""
    members, offsets = ragged.flatten_values(buckets)
    bucket_ids = ragged.owners(np.diff(offsets))
    members = members[np.lexsort((members, bucket_ids))]
    roots = left = np.arange(len(members))
    for gap in range(1, np.diff(offsets).max(initial=0)):
        left = left[left + gap < offsets[bucket_ids[left] + 1]]
        diff_bits = (members[left] ^ members[left + gap]).view(np.uint64)
        matched = left[np.bitwise_count(diff_bits) <= radius]
        roots = _union_components(roots, matched, matched + gap)
    linked = np.flatnonzero(roots != np.arange(len(members)))
    edges = pa.StructArray.from_arrays(
        [members[linked], members[roots[linked]]], ["node", "root"]
    )
    return ragged.to_list_array(edges, np.searchsorted(linked, offsets))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each pair and return every element's root (the smallest index)."""
    while (unmerged := roots[left] != roots[right]).any():
        root_pairs = roots[left[unmerged]], roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
