"""Toxicity scoring with a convolutional network over hashed words and per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from strata.llm import ragged
from strata.llm.convnet import Architecture, ConvNet, Sequences, TrainingConfig
from strata.llm.documents import TEXT
from strata.llm.examples import SampleLimits, clean_labels, sample_examples
from strata.llm.words import Words
from strata.llm.workers import batch_udf
from strata.operators.frames import aggregate, with_columns
from strata.operators.skew import skew_aware_lookup
from strata.scratch import materialize

ARCHITECTURE = Architecture(
    symbols=1 << 19,
    dimensions=8,
    widths=(1, 2, 3),
    filters_per_width=16,
    chunk_stride=64,
    combine="max",
)
SAMPLE = SampleLimits(rows=4000, text_bytes=12 << 20)
TRAINING = TrainingConfig(steps=400, per_label=16, learning_rate=0.01, long_from=2048)

# Prefix lengths in bytes. Words with a common prefix share part of their embedding.
STEM_LENGTHS = (4, 5, 7)

# Thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 1000
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier whose size is fixed by its architecture."""

    network: ConvNet

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.network.predict(_hash_words(texts, self.network.architecture))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SAMPLE,
    training: TrainingConfig = TRAINING,
    architecture: Architecture = ARCHITECTURE,
) -> ToxicityModel:
    """Train on the documents that ``labels`` (doc_id, label) marks as toxic (1) or non-toxic (0).

    The training sample is capped by ``sample_limits``; texts are not truncated. Null ids and null
    or conflicting labels are ignored, and duplicate ids resolve to the maximum text. With no
    training examples, every score is 0.5.
    """
    texts, targets = sample_examples(docs, labels, sample_limits)
    sequences = _hash_words(texts, architecture)
    embeddings = np.zeros((architecture.symbols, architecture.dimensions), np.float32)
    embeddings[:, 0] = _log_count_ratios(sequences, targets, architecture.symbols)
    network = ConvNet(architecture, embeddings, training.seed)
    network.fit(sequences, targets, training)
    return ToxicityModel(network)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 that depends only on the full text.

    Rows are scored independently, so duplicates and null ids are kept. Null text scores as empty.
    """
    score_udf = batch_udf(docs.sparkSession, model.scores, "double")
    return docs.withColumn("score", score_udf(expr(TEXT)))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximizes F1 over all its labelled documents.

    Ties go to the threshold closest to the default. Null languages and those with fewer than
    ``min_examples`` of either label are omitted. Scores are bucketed and counted before the
    shuffle, so even the largest language has only about a thousand rows in its window partition.
    """
    labelled = scored.select("doc_id", "lang", "score").join(
        clean_labels(labels), "doc_id"
    )
    labelled = labelled.filter("lang IS NOT NULL AND score IS NOT NULL")
    bucketed = with_columns(labelled, step=f"floor(score * {THRESHOLD_STEPS})")
    counts = aggregate(
        bucketed, ["lang", "step"], toxic="sum(label)", clean="sum(1 - label)"
    )
    desc_window = "OVER (PARTITION BY lang ORDER BY step DESC)"
    # All thresholds from just above the next lower score up to this one flag the same documents.
    lower_bound = f"double(lead(step, 1, -1) {desc_window} + 1) / {THRESHOLD_STEPS}"
    curve = with_columns(
        counts,
        caught=f"sum(toxic) {desc_window}",
        flagged=f"sum(toxic + clean) {desc_window}",
        all_toxic="sum(toxic) OVER (PARTITION BY lang)",
        all_clean="sum(clean) OVER (PARTITION BY lang)",
        threshold=f"least(greatest({DEFAULT_THRESHOLD}D, {lower_bound}), step / {THRESHOLD_STEPS})",
    )
    sort_key = f"caught / (flagged + all_toxic), -abs(threshold - {DEFAULT_THRESHOLD}), threshold"
    eligible = curve.filter(f"least(all_toxic, all_clean) >= {min_examples}")
    return aggregate(
        eligible, ["lang"], threshold=f"max_by(threshold, struct({sort_key}))"
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or replace ``threshold`` (looked up by ``lang``) and ``flagged`` (score >= threshold).

    Languages without a threshold use the default. The thresholds are materialized first, so Spark
    can broadcast them based on their actual size; otherwise ``doc_id`` salts the skewed languages.
    """
    nested_df = scored.selectExpr("doc_id", "lang", "struct(*) AS doc")
    joined = skew_aware_lookup(nested_df, materialize(thresholds), "lang", ["doc_id"])
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    doc = col("doc").withField("threshold", threshold)
    doc = doc.withField("flagged", col("doc.score") >= threshold)
    return joined.select(doc.alias("doc")).select("doc.*")


def _hash_words(texts: pa.Array, architecture: Architecture) -> Sequences:
    """Hash each word to two embedding indices, to mitigate collisions, plus one per stem."""
    symbols = [np.zeros((0, 2 + len(STEM_LENGTHS)), np.int32)]
    lengths = [np.zeros(0, np.int64)]
    for batch_slice in ragged.iter_batch_slices(
        ragged.flatten_bytes(texts)[1], 1 << 20
    ):
        cleaned = pc.replace_substring_regex(
            texts[batch_slice], r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        words = Words(pc.utf8_lower(cleaned))
        word_hashes = words.hashes()
        hashes = np.stack(
            [word_hashes, word_hashes >> 32, *map(words.hashes, STEM_LENGTHS)], axis=1
        )
        symbols.append((hashes.astype(np.uint32) % architecture.symbols).view(np.int32))
        lengths.append(np.diff(words.offsets))
    return Sequences(
        np.concatenate(symbols), ragged.lengths_to_offsets(np.concatenate(lengths))
    )


def _log_count_ratios(
    sequences: Sequences, labels: np.ndarray, num_symbols: int
) -> np.ndarray:
    """Compute the smoothed toxic to non-toxic log-count ratio of each embedding row.

    Max pooling passes gradients to one window per filter, so a randomly initialized network tends
    to memorize each toxic example by a rare word. Initializing one dimension with these ratios,
    which give no weight to words seen in a single example, biases it towards shared words.
    """
    counts = np.zeros((2, num_symbols), np.float32)
    for label, start, end in zip(labels, sequences.offsets, sequences.offsets[1:]):
        counts[label, sequences.symbols[start:end].ravel()] += 1
    clean_per_toxic = (np.sum(labels == 0) + 1) / (np.sum(labels == 1) + 1)
    ratio = np.maximum(counts[1], 1) / (counts[0] / clean_per_toxic + 1)
    return np.log(np.maximum(ratio, 1))
