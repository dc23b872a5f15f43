"""Labelled training examples for the classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from strata.llm.documents import TEXT
from strata.operators.frames import aggregate, summary_frame, union_all
from strata.scratch import ScratchDir


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the number of documents and bytes of text used to train a network."""

    rows: int
    text_bytes: int


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, invalid values and conflicts."""
    valid = labels.selectExpr("doc_id", "try_cast(label AS double) AS label")
    valid = valid.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    label_ranges = aggregate(
        valid, ["doc_id"], label="int(max(label))", lowest="min(label)"
    )
    return label_ranges.filter("label = lowest").drop("lowest")


def sample_examples(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct full texts and their labels within ``limits``, scanning the texts once.

    Selection and ordering are hash-based, so the result is independent of partitioning and retries.
    """
    doc_labels = clean_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    with ScratchDir(docs.sparkSession) as scratch:
        doc_labels = scratch.materialize(doc_labels)
        sampled_labels = union_all(
            doc_labels.filter(f"label = {label}")
            .orderBy(xxhash64("doc_id"))
            .limit(limits.rows)
            for label in (0, 1)
        )
        texts = docs.selectExpr("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        texts = aggregate(texts, ["doc_id", "label"], text=f"max({TEXT})")
        examples = scratch.materialize(
            texts.withColumn("draw", xxhash64("text", "label"))
        )
        selected = examples.join(
            broadcast(_limit_by_bytes(examples, limits.text_bytes)), "doc_id"
        )
        sample = selected.select("draw", "text", "label").toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def _limit_by_bytes(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily select ids of distinct examples in ``draw`` order, up to ``max_bytes`` per label."""
    sizes = aggregate(
        examples,
        ["draw", "label"],
        doc_id="min(doc_id)",
        size="max(octet_length(text))",
    )
    remaining_bytes = [max_bytes, max_bytes]
    selected_ids = []
    for _, label, doc_id, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append([doc_id])
    return summary_frame(examples.sparkSession, selected_ids, "doc_id long")
