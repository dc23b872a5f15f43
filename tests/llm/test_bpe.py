"""Tests for the BPE transducer and streaming decoder against tiktoken and Python's codecs."""

import codecs
import hashlib
import struct
import sys
import unicodedata
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import bpe, queries
from strata.llm.stretches import SPLIT_PATTERN, SegmentEncoder, split_segments
from strata.llm.transducer import Transducer
from strata.llm.utf8 import Utf8StreamDecoder
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    read_rows,
    with_clashing_columns,
)
from tests.support import make_df, get_physical_plan

EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        [*" \t\n\r\x1c\x85\xa0 　'.-1aZé漢\U0001f642", "'s", "'ll", "the", "  "]
    )
).map("".join)
UTF8_BOUNDARY_BYTES = st.sampled_from(
    b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4"
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, max_examples=300)


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<i", packed_ids)]


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@HYPOTHESIS_SETTINGS
@given(EDGE_CASE_TEXT)
def test_segmentation_preserves_pretokenization(text):
    segments, _ = split_segments(pa.array([text]))
    split = regex.compile(SPLIT_PATTERN).findall
    assert [
        piece for segment in segments.to_pylist() for piece in split(segment)
    ] == split(text)


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(EDGE_CASE_TEXT, max_size=4))
def test_token_ids_match_tiktoken(encoder, tiktoken_ids, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(tiktoken_ids, texts))


def test_unicode_character_classes_match_tiktoken(encoder, tiktoken_ids):
    code_points = [
        *range(0x300),
        *range(0x2000, 0x2070),
        *range(0x300, sys.maxunicode, 97),
    ]
    # Include unassigned code points, since that is where Unicode versions differ.
    characters = [c for c in map(chr, code_points) if unicodedata.category(c) != "Cs"]
    texts = [f"{c}'s 1{c}\n\n{c}" for c in characters]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(tiktoken_ids, texts))


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.text("ab", min_size=2, max_size=4), unique=True))
def test_transducer_respects_arbitrary_merge_ranks_under_state_eviction(merges):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "t", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    transducer = Transducer(ranks, capacity=16)
    for text in (
        "".join(letters) for n in (3, 4, 7) for letters in product("ab", repeat=n)
    ):
        assert unpack_token_ids(
            transducer.encode(text.encode())
        ) == reference.encode_ordinary(text)


@pytest.mark.parametrize("unit", ["a", "-", "0", "abc", "internationalization", "é"])
def test_transducer_emits_tokens_with_bounded_lookahead(ranks, tiktoken_ids, unit):
    transducer = Transducer(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    text = unit * (3000 // len(unit))
    max_token_length = max(token_lengths.values())
    state, ids, pending_bytes = 0, [], 0
    for byte in text.encode():
        state, emitted = transducer.feed(state, bytes([byte]))
        ids += unpack_token_ids(emitted)
        pending_bytes += 1 - sum(map(token_lengths.get, unpack_token_ids(emitted)))
        assert pending_bytes <= 2 * max_token_length
    assert ids + unpack_token_ids(transducer.finish(state)) == tiktoken_ids(text)


def test_segments_are_encoded_once_until_cache_is_full():
    cache_misses = []

    class LengthEncoder(SegmentEncoder):
        def encode_stretches(self, segments: list[str]) -> list[bytes]:
            cache_misses.extend(segments)
            return [struct.pack("<i", len(segment)) for segment in segments]

    encode = LengthEncoder(cache_bytes=200).encode
    assert encode(pa.array(["a bb bb", "", "a"])).to_pylist() == [[1, 3, 3], [], [1]]
    assert encode(pa.array([" bb " + "c" * 300])).to_pylist() == [[3, 301]]
    assert encode(pa.array(["a"])).to_pylist() == [[1]]
    assert cache_misses == ["a", " bb", " " + "c" * 300, "a"]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(UTF8_BOUNDARY_BYTES)))
def test_utf8_stream_decoder_matches_codecs_for_arbitrary_chunks(chunks):
    decoder = Utf8StreamDecoder()
    chunks = list(map(bytes, chunks))
    text = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert text == codecs.decode(b"".join(chunks), errors="replace")


def test_streaming_decode_buffers_only_incomplete_characters(ranks):
    ids = [ranks[bytes([byte])] for byte in "a\U0001f642é".encode()[:-1]]
    chunks = list(bpe.Decoder(ranks).stream([token_id] for token_id in ids))
    assert chunks == ["a", "", "", "", "\U0001f642", "", "�"]


def test_edge_case_rows_round_trip_and_are_encoded_once(spark, ranks, tiktoken_ids):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    decoded_df = bpe.decode_documents(bpe.encode_documents(docs_df, ranks), ranks)
    actual_df = decoded_df.select("doc_id", "token_ids", "decoded")
    expected = [
        (doc_id, tiktoken_ids(text or ""), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
    assert get_physical_plan(actual_df).count(
        "in_batches("
    ) == 2 and "Exchange" not in get_physical_plan(actual_df)
    fused_df = bpe.encode_and_decode(docs_df, ranks).select(*actual_df.columns)
    assert sort_rows(fused_df.collect()) == sort_rows(expected)
    assert get_physical_plan(fused_df).count("in_batches(") == 1
    assert bpe.encode_documents(make_documents(spark, []), ranks).collect() == []


def test_invalid_token_ids_decode_to_replacement_characters(spark, ranks):
    id_arrays = [None, [], [ranks[b"a"], None, -1, 10**6, ranks[b"\xff"]]]
    decoded_df = bpe.decode_documents(
        make_df(spark, "token_ids array<int>", *zip(id_arrays)), ranks
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "a" + "�" * 4]


def test_corpus_round_trip_digests_match_tiktoken(spark, corpus, tiktoken_ids):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = tiktoken_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    rows = read_rows(corpus, "documents", "doc_id", "text")
    actual = queries.bpe_round_trip(spark, corpus).collect()
    assert sort_rows(actual) == sort_rows(build_expected_row(*row) for row in rows)
