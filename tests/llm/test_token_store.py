"""Tests for writing and reading token ids in ORC format."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow.orc as orc
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from strata.llm import queries, vocabulary
from strata.llm.token_store import OrcLayout, read_tokens, write_tokens
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    read_rows,
    with_clashing_columns,
)
from tests.support import override_spark_conf


def encode_whole_texts(
    tokenizer_name: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(vocabulary.tokenizer_file(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


@pytest.mark.parametrize("name", [vocabulary.TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    spark, tmp_path, name
):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    store_dir = str(tmp_path)
    write_tokens(docs, store_dir, vocabulary.tokenizer_file(name), end_id=7, shards=4)
    actual = read_tokens(spark, store_dir).orderBy("start").collect()
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    expected = zip(doc_ids, encode_whole_texts(name, texts, 7))
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == sort_rows(
        expected
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_empty_store_is_readable_and_overwrite_raises(spark, tmp_path):
    tokenizer_path = vocabulary.tokenizer_file(vocabulary.TOKENIZER)
    write_tokens(make_documents(spark, []), str(tmp_path), tokenizer_path, end_id=0)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            make_documents(spark, [(1, "a")]), str(tmp_path), tokenizer_path, end_id=0
        )


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory) -> Path:
    """Write a token store with even doc ids in a single multi-stripe ORC file."""
    store_dir = tmp_path_factory.mktemp("tokens")
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    tokenizer_path = vocabulary.tokenizer_file(vocabulary.TOKENIZER)
    layout = OrcLayout(64 << 10)
    write_tokens(
        docs, str(store_dir), tokenizer_path, end_id=0, shards=1, layout=layout
    )
    return store_dir


def test_stripes_have_run_length_encoding_row_indexes_and_bloom_filters(spark, striped):
    (path,) = striped.glob("documents/*.orc")
    orc_file = orc.ORCFile(path)
    assert orc_file.nstripes > 3 and orc_file.row_index_stride == 1000
    assert orc_file.read(["doc_id"])["doc_id"].to_pylist() == list(range(0, 40_000, 2))

    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsc.hadoopConfiguration()
    options = apache.orc.OrcFile.readerOptions(hadoop_conf)
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0))
    streams = {(s.getColumn(), s.getKind().toString()) for s in footer.getStreamsList()}
    doc_id_column, token_id_column = 1, 6
    assert {
        (doc_id_column, "ROW_INDEX"),
        (doc_id_column, "BLOOM_FILTER_UTF8"),
    } <= streams
    assert (token_id_column, "ROW_INDEX") in streams
    assert footer.getColumns(token_id_column).getKind().toString() == "DIRECT_V2"


def test_multi_stripe_file_is_split_across_tasks(spark, striped):
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        tasks_df = read_tokens(spark, str(striped)).selectExpr(
            "spark_partition_id() AS task"
        )
        rows_per_task = [
            row["count"] for row in tasks_df.groupBy("task").count().collect()
        ]
    assert len(rows_per_task) > 2 and sum(rows_per_task) == 20_000


@pytest.mark.parametrize("doc_id, scanned", [(20_002, 1000), (20_003, 0)])
def test_predicate_pushdown_scans_at_most_one_row_group(
    spark, striped, doc_id, scanned
):
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = read_tokens(spark, str(striped)).filter(f"doc_id = {doc_id}")
        assert len(filtered_df.collect()) == bool(scanned)
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == scanned


def test_corpus_checksums_match_tokenizers_library(spark, corpus):
    doc_ids, texts = zip(*sorted(read_rows(corpus, "documents", "doc_id", "text")))
    token_lists = encode_whole_texts(vocabulary.TOKENIZER, texts, 0)
    checksums = (zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_lists)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_lists), initial=0),
        map(len, token_lists),
        checksums,
    )
    assert sort_rows(queries.stored_token_ids(spark, corpus).collect()) == sort_rows(
        expected
    )
