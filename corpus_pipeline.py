"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate and encode.

Every stage takes (spark, docs, data_dir), where ``data_dir`` contains the ``benchmark`` table. All
stages except the last preserve their input columns, regardless of column names, and all stages
accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from strata.llm import bpe, decontamination, language, line_dedup, simhash, vocabulary
from strata.llm.documents import IS_HELD_OUT, TEXT, read_table
from strata.operators.frames import with_columns
from strata.scratch import ScratchDir
from strata.session import session_builder

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents classified as one of the labelled languages with probability above 0.5.

    Documents with null text or no letters are dropped. A null ID or ``lang`` does not exclude a
    row, and duplicate rows are kept or dropped together. If there is no training data for any
    language, all documents containing a letter are kept.
    """
    ranks = vocabulary.read_ranks(
        vocabulary.tokenizer_file(vocabulary.MULTILINGUAL_RANKS)
    )
    model = language.fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"), list(ranks))
    if not model.languages:
        return docs.filter(rf"{TEXT} RLIKE r'\pL'")
    return language.filter_languages(docs, model, MIN_LANGUAGE_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and update ``n_chars``.

    All rows are kept, even if their text becomes empty, and null text stays null. Null IDs sort
    last, and rows with the same ID and text are treated as one document.
    """
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID per SimHash cluster, linked by Hamming distance <= 2.

    Duplicate rows form one cluster, as do all null and blank texts. Null IDs sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Each row is evaluated on its own text, regardless of ID. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null and empty texts produce no tokens. All rows are kept, as are all other columns except one
    named ``decoded``.
    """
    ranks = vocabulary.read_ranks(vocabulary.tokenizer_file(vocabulary.RANKS))
    decoded_df = bpe.encode_and_decode(docs, ranks)
    result_df = with_columns(
        decoded_df, n_tokens="bigint(size(token_ids))", lossless=f"decoded = {TEXT}"
    )
    return result_df.drop("text", "decoded")


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor
    recomputes at most part of one stage. Each output is deleted once the next has been written.
    """
    docs = read_table(spark, data_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchDir(spark)
        docs = scratch.materialize(stage(spark, docs, data_dir))
        if previous_scratch:
            previous_scratch.close()
        previous_scratch = scratch
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    run(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
