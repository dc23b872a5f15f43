"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles indexed by position. A document span that
contains t of the window's n shingles must contain at least one of any n - t + 1 of them, so only
the n - t + 1 rarest in the corpus are joined with the documents (Chaudhuri, Ganti and Kaushik,
2006). Length and positional filters prune candidates before words are compared (Xiao et al., 2008).

The texts are scanned twice and never shuffled. Scan output is pruned by a size-bounded Bloom
filter. The benchmark itself is only ever joined, so it can be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strata.llm import ragged
from strata.llm.bloom import MAX_BYTES, BloomFilter, build_bloom_filter
from strata.llm.documents import KEY, KEY_TYPE, TEXT, with_doc_key
from strata.llm.spans import merge_spans
from strata.llm.words import Words, shingle_hashes
from strata.llm.workers import batch_udf
from strata.operators.frames import aggregate, with_columns
from strata.operators.joins import lookup_join, anti_join
from strata.operators.skew import skew_aware_lookup
from strata.scratch import ScratchDir, materialize

PROBES_PER_BATCH = 20_000


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a window of ``window_words`` consecutive words of a benchmark item.

    A document span of the same length matches if it contains at least the fraction ``containment``
    of the window's shingles at the same positions. A value of 1 requires an exact match; lower
    values tolerate word substitutions. ``filter_bytes`` caps the size of the broadcast Bloom filter
    and doesn't affect the result.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0
    filter_bytes: int = MAX_BYTES

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need a word, and containment lies in (0, 1]"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, n_words, n_hit and the matched ``spans`` and ``item_ids`` for every row.

    ``benchmark`` must have item_id and text columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. An item shorter than a window forms a single window.
    A document word counts as a hit if any match covers it. Spans are zero-based, end-exclusive
    word ranges.

    Null and empty texts have no words and match nothing. Items that share an id are listed once;
    an item with a null id produces hits but isn't listed. Duplicate document rows and null
    document ids are preserved, each with the result for its own text. Other columns are ignored.
    """
    probes, matches = _find_matches(docs, benchmark, config)
    covered = "transform(collect_set(struct(start, end)), run -> sequence(run.start, run.end - 1))"
    hits = aggregate(
        matches,
        ["key"],
        spans=merge_spans(f"array_distinct(flatten({covered}))", 1),
        item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
    )
    word_counts = probes.filter("shingle IS NULL").select("key", "n_words")
    return lookup_join(word_counts, hits, "key").selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(aggregate(spans, 0L, (total, run) -> total + run.end - run.start), 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving all columns."""
    _, matches = _find_matches(docs, benchmark, config)
    # These keys grow with the corpus, so never broadcast them. A hash join avoids sorting texts.
    contaminated = matches.select("key").distinct().hint("shuffle_hash")
    return anti_join(with_doc_key(docs), contaminated).select("doc.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized document probes and the verified window matches."""
    with ScratchDir(docs.sparkSession) as scratch:
        windows = scratch.materialize(_build_windows(benchmark, config))
        widths = [row.width for row in windows.select("width").distinct().collect()]
        tokens = windows.selectExpr("*", "posexplode(shingles) AS (place, shingle)")
        token_scanner = _Scanner(
            build_bloom_filter(tokens, "shingle", config.filter_bytes), widths
        )
        prefixes = materialize(_prefixes(tokens, _count_shingles(docs, token_scanner)))
    prefix_scanner = _Scanner(
        build_bloom_filter(prefixes, "shingle", config.filter_bytes), widths
    )
    probes = materialize(_build_probes(docs, prefix_scanner, config.window_words))
    return probes, _verify_probes(probes.filter("shingle IS NOT NULL"), prefixes)


def _build_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct window with its item ids, shingles, shingle width and minimum overlap."""
    shingle_fn = partial(
        _shingle_items, shingle_words=min(config.shingle_words, config.window_words)
    )
    return_type = "struct<words: array<string>, shingles: array<long>, width: int>"
    item_col = batch_udf(benchmark.sparkSession, shingle_fn, return_type)(expr(TEXT))
    items = benchmark.select("item_id", item_col.alias("item")).select(
        "item_id", "item.*"
    )
    items = with_columns(
        items.filter("width > 0"), length=f"least(size(words), {config.window_words})"
    )
    shingles_expr = "slice(shingles, i, length - width + 1)"
    window_expr = (
        f"struct(slice(words, i, length) AS words, {shingles_expr} AS shingles)"
    )
    explode_expr = (
        f"inline(transform(sequence(1, size(words) - length + 1), i -> {window_expr}))"
    )
    windows = aggregate(
        items.selectExpr("item_id", "width", explode_expr),
        ["words", "shingles", "width"],
        item_ids="sort_array(collect_set(item_id))",
    )
    return with_columns(
        windows,
        n_shingles="size(shingles)",
        needed=f"greatest(1, ceil(size(shingles) * {config.containment:.9f}))",
    )


def _count_shingles(docs: DataFrame, scanner: "_Scanner") -> DataFrame:
    """Count candidate shingles across the corpus, pre-aggregating per batch before the shuffle."""
    scanner_bc = docs.sparkSession.sparkContext.broadcast(scanner)
    counts = docs.selectExpr(f"{TEXT} AS text").mapInArrow(
        lambda batches: map(scanner_bc.value.count, batches),
        "shingle long, frequency long",
    )
    return aggregate(counts, ["shingle"], frequency="sum(frequency)")


def _prefixes(tokens: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return each window's prefix: its rarest shingles, one of which any match must contain.

    Shingles absent from the corpus count toward the prefix length but don't need to be probed.
    """
    rarity = "row_number() OVER (PARTITION BY words ORDER BY frequency NULLS FIRST, shingle, place)"
    ranked = with_columns(tokens.join(frequencies, "shingle", "left"), rarity=rarity)
    prefixes = ranked.filter(
        "rarity <= n_shingles - needed + 1 AND frequency IS NOT NULL"
    )
    return prefixes.drop("shingles", "rarity", "frequency")


def _build_probes(docs: DataFrame, scanner: "_Scanner", window_words: int) -> DataFrame:
    """Return a row per candidate prefix shingle occurrence, plus a null-shingle row per text."""
    scanner_bc = docs.sparkSession.sparkContext.broadcast(scanner)
    texts = docs.selectExpr(f"{KEY} AS key", f"{TEXT} AS text")

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from scanner_bc.value.probe(batch, window_words)

    columns = "n_words long, shingle long, position int, context_start int, context array<string>"
    return texts.mapInArrow(probe_batches, f"key {KEY_TYPE}, {columns}")


def _verify_probes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the key, start, end and item_ids of each match. The join salts frequent shingles."""
    joined = skew_aware_lookup(probes, prefixes, "shingle", ["key", "position"])
    aligned = with_columns(
        joined, start="position - place", end="position - place + size(words)"
    )
    in_bounds = aligned.filter(
        "size(words) <= n_words AND start >= 0 AND end <= n_words"
    )
    offset = "greatest(start - context_start, 0)"
    candidates = with_columns(
        in_bounds, found=f"slice(context, {offset} + 1, size(words))"
    )
    same_shingle = "i -> slice(found, i, width) = slice(words, i, width)"
    is_match = f"found = words OR size(filter(sequence(1, n_shingles), {same_shingle})) >= needed"
    return candidates.filter(is_match).select("key", "start", "end", "item_ids")


def _shingle_items(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    """Tokenize items and hash the shingle starting at each word. A short item is one shingle."""
    words = Words(texts)
    hashes = words.hashes()
    counts = np.diff(words.offsets)
    widths = np.minimum(counts, shingle_words).astype(np.int32)
    shingles = np.zeros(len(words), np.int64)
    for width in np.unique(widths):
        np.copyto(
            shingles,
            shingle_hashes(hashes, width),
            where=np.repeat(widths == width, counts),
        )
    word_lists = ragged.to_list_array(words.take(np.arange(len(words))), words.offsets)
    fields = [word_lists, ragged.to_list_array(shingles, words.offsets), widths]
    return pa.StructArray.from_arrays(fields, ["words", "shingles", "width"])


@dataclass(frozen=True)
class _Scanner:
    """Scans batches of texts for shingles of the given widths that pass a Bloom filter."""

    wanted: BloomFilter
    widths: list[int]

    def count(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        hits = [shingles for _, _, shingles in self._scan(Words(batch["text"]))]
        value_counts = np.unique(
            np.concatenate([np.zeros(0, np.int64), *hits]), return_counts=True
        )
        return pa.record_batch(list(value_counts), ["shingle", "frequency"])

    def probe(
        self, batch: pa.RecordBatch, window_words: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each candidate shingle with enough context to verify any window containing it."""
        words = Words(batch["text"])
        docs = pa.record_batch({"key": batch["key"], "n_words": np.diff(words.offsets)})
        types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string())]
        names = [*docs.schema.names, "shingle", "position", "context_start", "context"]
        yield pa.record_batch(
            [*docs.columns, *(pa.nulls(len(docs), t) for t in types)], names
        )
        for width, positions, shingles in self._scan(words):
            for chunk_start in range(0, len(positions), PROBES_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + PROBES_PER_BATCH)
                word_idx = positions[chunk]
                doc_idx = np.searchsorted(words.offsets, word_idx, "right") - 1
                doc_offsets = words.offsets[doc_idx]
                starts = np.maximum(word_idx + width - window_words, doc_offsets)
                sizes = (
                    np.minimum(word_idx + window_words, words.offsets[doc_idx + 1])
                    - starts
                )
                context = words.take(ragged.concat_ranges(starts, sizes))
                probe_values = [
                    shingles[chunk],
                    word_idx - doc_offsets,
                    starts - doc_offsets,
                ]
                columns = [
                    *docs.take(doc_idx).columns,
                    *map(pa.array, probe_values, types),
                ]
                columns.append(
                    ragged.to_list_array(context, ragged.lengths_to_offsets(sizes))
                )
                yield pa.record_batch(columns, names)

    def _scan(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the start positions and hashes of shingles that pass the filter.

        Shingles that cross a text boundary are dropped.
        """
        hashes = words.hashes()
        for width in self.widths:
            shingles = shingle_hashes(hashes, width)
            positions = self.wanted.find(shingles)
            doc_ends = words.offsets[np.searchsorted(words.offsets, positions, "right")]
            positions = positions[positions + width <= doc_ends]
            yield width, positions, shingles[positions]
