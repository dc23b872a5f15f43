"""Queries that run each operator on a directory of Parquet tables, given (spark, sf_dir).

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Documents marked ``held_out``
are excluded from training, so their results show how well a model generalizes. Large outputs are
returned as digests for comparison across runs or tools.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strata.functions.sql import is_in
from strata.llm import (
    bpe,
    decontamination,
    language,
    line_dedup,
    neighbours,
    pii,
    quality,
    ragged,
    simhash,
    token_store,
    toxicity,
    vocabulary,
)
from strata.llm.documents import IS_HELD_OUT, read_table
from strata.llm.workers import batch_udf
from strata.scratch import ScratchDir, materialize

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
END_OF_DOCUMENT = 0
CORE_PII_KINDS = ("email", "ip", "card", "phone")
QUERY_ID_STRIDE = 20
NUM_NEIGHBOURS = 20


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the global and per-language thresholds."""
    docs = read_table(spark, sf_dir, "documents")
    labels = _read_training_labels(spark, sf_dir, "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    scored = materialize(scored.select("doc_id", "lang", "score"))
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    return flagged.selectExpr(
        *_prediction_columns(TOXICITY_THRESHOLD),
        "threshold AS lang_threshold",
        "flagged",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the quality threshold."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.fit_quality(docs, _read_training_labels(spark, sf_dir, "quality"))
    return quality.score_quality(docs, model).selectExpr(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the tokenized corpus as ORC and read back each document's token range and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = f"{ScratchDir(spark).folder}/tokens"
    tokenizer = vocabulary.tokenizer_file(vocabulary.TOKENIZER)
    token_store.write_tokens(docs, output_dir, tokenizer, END_OF_DOCUMENT)
    checksum = batch_udf(spark, _crc32_of_ids, "long")(col("token_ids")).alias(
        "ids_crc32"
    )
    return token_store.read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    ranks = vocabulary.read_ranks(vocabulary.tokenizer_file(vocabulary.RANKS))
    docs = read_table(spark, sf_dir, "documents")
    return bpe.encode_and_decode(docs, ranks, packed=True).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_csv}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    return line_dedup.dedup_lines(read_table(spark, sf_dir, "documents")).drop(
        "removed"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group (Hamming distance up to 2)."""
    return simhash.near_duplicate_groups(
        read_table(spark, sf_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts for the core kinds."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(personal_data, s -> {is_in('s.kind', kinds)})"

    return pii.find_pii(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_by_kind(kind)})) AS n_{kind}"
            for kind in CORE_PII_KINDS
        ),
        f"sha2({format_spans(filter_by_kind(*CORE_PII_KINDS))}, 256) AS base_sha256",
        f"{format_spans('personal_data')} AS spans",
        "coalesce(array_max(personal_data.score), 0D) AS highest_score",
    )


def inner_product_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(f"vec_id % {QUERY_ID_STRIDE} = 0")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), queries, NUM_NEIGHBOURS
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from the set of language labels in the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    ranks = vocabulary.read_ranks(
        vocabulary.tokenizer_file(vocabulary.MULTILINGUAL_RANKS)
    )
    model = language.fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"), list(ranks))
    predictions = language.identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return labels.selectExpr("doc_id", f"{label_col} AS label")


def _prediction_columns(threshold: float) -> list[str]:
    predicted = f"int(score >= {threshold}D) AS predicted"
    return ["doc_id", f"{IS_HELD_OUT} AS held_out", "score", predicted]


def _crc32_of_ids(token_ids: pa.ListArray) -> pa.Array:
    """Compute the CRC32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    ids, offsets = ragged.flatten_values(token_ids)
    ids = ids.astype("<u4")
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
