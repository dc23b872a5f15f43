"""Byte-level BPE encoding and decoding of documents, with tiktoken-compatible token IDs."""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from tokenizers import Regex, pre_tokenizers

from strata.llm import ragged
from strata.llm.documents import TEXT
from strata.llm.stretches import SPLIT_PATTERN, TOKEN_ID, SegmentEncoder
from strata.llm.transducer import Transducer
from strata.llm.utf8 import Utf8StreamDecoder
from strata.llm.workers import batch_udf

# Code points are classified in blocks of this size. The surrogate range fills exactly one block.
_BLOCK, _SURROGATES = 0x800, 0xD800


class Encoder(SegmentEncoder):
    """Encodes text as token IDs by passing each match of the split pattern through a transducer."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks, self._split = ranks, _split_pattern()

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._ranks)

    def encode_stretches(self, segments: list[str]) -> Iterator[bytes]:
        encode = self._transducer.encode
        pre_tokenize = self._split.findall
        for segment in segments:
            yield b"".join([encode(piece.encode()) for piece in pre_tokenize(segment)])


class Decoder:
    """Decodes token IDs to text. Unknown IDs and invalid UTF-8 are replaced with U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        self._unknown = max(ranks.values()) + 1
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode chunks of token IDs, then flush any buffered bytes."""
        utf8_decoder = Utf8StreamDecoder()
        for ids in chunks:
            yield utf8_decoder.feed(self._bytes(np.asarray(ids, np.int64))[0].tobytes())
        yield utf8_decoder.close()

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a string."""
        ids, offsets = ragged.flatten_values(token_ids)
        data, token_offsets = self._bytes(ids)
        byte_offsets = token_offsets[offsets]
        utf8_decoder = Utf8StreamDecoder()
        texts = [
            utf8_decoder.feed(data[start:end].tobytes()) + utf8_decoder.close()
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]
        return pa.array(texts, pa.string())

    def _bytes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        return ragged.flatten_bytes(self._tokens.take(lookup_ids.astype(np.int32)))


def encode_documents(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add or replace ``token_ids`` by tokenizing the full ``text``, without a shuffle.

    Null and empty texts produce no tokens, and special tokens are treated as ordinary text. Rows
    are encoded independently, so duplicate rows and null document IDs are preserved.
    """
    encode_udf = batch_udf(df.sparkSession, Encoder(ranks).encode, "array<int>")
    # Mark as nondeterministic, or Catalyst would re-encode in every Python UDF that reads the IDs.
    return df.withColumn("token_ids", encode_udf.asNondeterministic()(expr(TEXT)))


def decode_documents(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids``, without a shuffle.

    A null or empty list decodes to an empty string. Null IDs, unknown IDs and invalid UTF-8 are
    replaced with U+FFFD.
    """
    decode_udf = batch_udf(df.sparkSession, Decoder(ranks).decode, "string")
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def encode_and_decode(
    df: DataFrame, ranks: dict[bytes, int], packed: bool = False
) -> DataFrame:
    """Encode and decode in one Python worker per task instead of two, using much less memory.

    If ``packed`` is set, ``token_ids`` is a single binary value of little-endian 32-bit integers.
    """
    round_trip = partial(_round_trip_batch, Encoder(ranks), Decoder(ranks), packed)
    return_type = (
        f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: string>"
    )
    result = batch_udf(df.sparkSession, round_trip, return_type)(expr(TEXT))
    return df.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


@cache
def _split_pattern() -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with character classes expanded to match the tokenizer libraries.

    Python's own libraries use other Unicode versions, which differ by thousands of letters.
    """
    letters, digits, spaces = map(_char_class_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    expansions = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{digits}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{digits}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    class_pattern = "|".join(map(re.escape, expansions))
    return re.compile(
        re.sub(class_pattern, lambda match: expansions[match[0]], SPLIT_PATTERN)
    )


def _char_class_ranges(name: str) -> str:
    """Expand a named character class into explicit ranges for use inside regex brackets."""
    find_runs = pre_tokenizers.Split(
        Regex(f"{name}+"), "removed", invert=True
    ).pre_tokenize_str
    blocks = np.arange(sys.maxunicode + 1, dtype="<u4").reshape(-1, _BLOCK)
    texts = (
        block.tobytes().decode("utf-32-le")
        for block in blocks
        if block[0] != _SURROGATES
    )
    return "".join(
        f"{run[0]}-{run[-1]}" for text in texts for run, _ in find_runs(text)
    )


def _round_trip_batch(
    encoder: Encoder, decoder: Decoder, packed: bool, texts: pa.Array
) -> pa.Array:
    token_ids = encoder.encode(texts)
    decoded = decoder.decode(token_ids)
    if packed:
        ids, offsets = ragged.flatten_values(token_ids)
        data = ids.astype(TOKEN_ID, copy=False)
        token_ids = ragged.to_binary_array(data, offsets * TOKEN_ID.itemsize).cast(
            pa.binary()
        )
    return pa.StructArray.from_arrays([token_ids, decoded], ["token_ids", "decoded"])
