"""Document quality scoring with a byte-level convolutional network that needs no tokenizer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strata.llm import ragged
from strata.llm.convnet import Architecture, ByteConvNet, Sequences, TrainingConfig
from strata.llm.documents import TEXT
from strata.llm.examples import SampleLimits, sample_examples
from strata.llm.workers import batch_udf

ARCHITECTURE = Architecture(
    symbols=256,
    dimensions=8,
    widths=(2, 4),
    filters_per_width=32,
    chunk_stride=128,
    combine="mean",
)
SAMPLE = SampleLimits(rows=3000, text_bytes=12 << 20)
TRAINING = TrainingConfig(steps=300, per_label=8, learning_rate=0.02)


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier whose size depends only on its architecture."""

    network: ByteConvNet

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.network.predict(_byte_sequences(texts)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SAMPLE,
    training: TrainingConfig = TRAINING,
    architecture: Architecture = ARCHITECTURE,
) -> QualityModel:
    """Train a quality classifier from ``labels`` (doc_id, label), where 1 is good and 0 is poor.

    Documents are sampled up to ``sample_limits`` and never truncated. Null ids and null or
    conflicting labels are ignored; duplicate ids keep the maximum text. With no training examples,
    every score is 0.5.
    """
    texts, targets = sample_examples(docs, labels, sample_limits)
    shape = (architecture.symbols, architecture.dimensions)
    embeddings = np.random.default_rng(training.seed + 1).normal(scale=0.5, size=shape)
    network = ByteConvNet(architecture, embeddings, training.seed)
    network.fit(_byte_sequences(texts), targets, training)
    return QualityModel(network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of good quality assuming equal class priors.

    The full text is split into overlapping chunks, which are max-pooled and then averaged by
    length, so a clean opening can't mask low-quality content later. Rows are scored independently,
    so duplicates and null ids are preserved. Null text is scored as an empty string.
    """
    score_udf = batch_udf(docs.sparkSession, model.scores, "double")
    return docs.withColumn("score", score_udf(expr(TEXT)))


def _byte_sequences(texts: pa.Array) -> Sequences:
    data, offsets = ragged.flatten_bytes(texts)
    return Sequences(data[:, None], offsets)
