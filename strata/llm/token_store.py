"""A tokenized corpus stored as ORC files, sorted by document id.

A token store is a directory with two tables. ``documents`` has one row of token ids per document,
range-partitioned into shards by ascending document id. ``shards`` records each shard's global
token offset; it is written last, so its presence marks the store as complete.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from tokenizers import Tokenizer

from strata.llm import ragged
from strata.llm.documents import TEXT
from strata.llm.stretches import TOKEN_ID, SegmentEncoder
from strata.llm.workers import prepare_workers
from strata.operators.frames import aggregate, with_columns

DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
SHARDS_SCHEMA = "shard int, n_documents long, n_tokens long, first_id long, last_id long, start long"

SEGMENTS_PER_CALL = 256


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Reads are parallelized by stripe and skip data by row index group."""

    stripe_bytes: int = 32 << 20
    rows_per_index_group: int = 1000
    bloom_false_positives: float = 0.01

    @property
    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            # This format version supports RLE v2, the bit-packed integer run-length encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": min(self.rows_per_index_group, 10_000),
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


class LibraryEncoder(SegmentEncoder):
    """Encodes batches of texts with a tokenizer serialized by the ``tokenizers`` library."""

    def __init__(self, tokenizer_file: str | Path):
        super().__init__()
        self._saved = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_stretch = _splits_at_spaces(json.loads(self._saved))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._saved)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_stretch:
            return super().encode(texts)
        encodings = (
            self._tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        return pa.array(
            [np.array(e.ids, TOKEN_ID) for e in encodings], pa.list_(pa.int32())
        )

    def encode_stretches(self, segments: list[str]) -> Iterator[bytes]:
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            batch = segments[start : start + SEGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed = np.array(encoding.ids, TOKEN_ID).tobytes()
            bounds = (
                np.searchsorted(encoding.word_ids, range(len(batch) + 1))
                * TOKEN_ID.itemsize
            )
            yield from map(
                packed.__getitem__, map(slice, bounds.tolist(), bounds[1:].tolist())
            )


def write_tokens(
    docs: DataFrame,
    store_path: str,
    tokenizer_file: str | Path,
    end_id: int,
    shards: int | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text in full, append ``end_id`` and write a token store; fail if one exists.

    The text is shuffled once, by range, and tokenized during the write. The number of ``shards``
    defaults to the session's partitioning settings. Null or empty text yields only the end id, and
    special token strings are encoded as ordinary text. Null ids sort first. Rows with duplicate
    ids are all written, ordered by a hash of their text. Other columns are dropped.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_encode = spark.sparkContext.broadcast(
        LibraryEncoder(tokenizer_file).encode
    )

    def tokenize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            ids, bounds = ragged.flatten_values(broadcast_encode.value(batch["text"]))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": batch_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": ragged.to_list_array(ids, bounds),
                }
            )
            batch_offset += len(ids)

    texts = docs.selectExpr(
        "CAST(doc_id AS long)", f"{TEXT} AS text", "xxhash64(text) AS tie"
    )
    sort_keys = ["doc_id", "tie"]
    sharded = texts.repartitionByRange(*([shards] if shards else []), *sort_keys)
    sorted_df = with_columns(
        sharded.sortWithinPartitions(*sort_keys), shard="spark_partition_id()"
    )
    tokens = sorted_df.mapInArrow(tokenize_shard, DOCUMENTS_SCHEMA)
    tokens.write.options(**layout.options).orc(f"{store_path}/documents")

    shard_stats = aggregate(
        _read_documents(spark, store_path),
        ["shard"],
        n_documents="count(*)",
        n_tokens="sum(n_tokens)",
        first_id="min(doc_id)",
        last_id="max(doc_id)",
    )
    shard_index = with_columns(
        shard_stats, start="sum(n_tokens) OVER (ORDER BY shard) - n_tokens"
    )
    shard_index.write.orc(f"{store_path}/shards")


def read_tokens(spark: SparkSession, store_path: str) -> DataFrame:
    """Read a token store as doc_id, start (the global token offset), n_tokens and token_ids.

    Tasks read stripes independently. A filter on ``doc_id`` is pushed down to the files, where
    statistics and Bloom filters skip non-matching stripes and row index groups.
    """
    # Small enough to broadcast: one row per task that wrote the store.
    shards = (
        spark.read.schema(SHARDS_SCHEMA)
        .orc(f"{store_path}/shards")
        .select("shard", "start")
    )
    joined = _read_documents(spark, store_path).join(broadcast(shards), "shard")
    return joined.selectExpr(
        "doc_id", "start + offset AS start", "n_tokens", "token_ids"
    )


def _read_documents(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).orc(f"{store_path}/documents")


def _splits_at_spaces(config: dict) -> bool:
    """Return whether the tokenizer first applies the standard byte-level regex to the raw text."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and all(token["special"] for token in config.get("added_tokens", []))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
    )
