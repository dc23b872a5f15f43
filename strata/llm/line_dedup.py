"""Deduplicate runs of lines across a corpus in pure Spark SQL, keeping the first occurrence.

The rule follows Raffel et al., "Exploring the Limits of Transfer Learning with a Unified
Text-to-Text Transformer" (2020): single lines repeat by chance, but three in a row rarely do.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strata.llm.documents import KEY, with_doc_key
from strata.llm.spans import indices, let, merge_spans, exclude_spans
from strata.operators.frames import aggregate, with_columns
from strata.operators.joins import lookup_join
from strata.operators.skew import skew_aware_lookup
from strata.scratch import ScratchDir, materialize

WINDOW_LINES = 3

_LINES = r"split(doc.text, '\n')"


def dedup_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Return doc_id, deduplicated text, n_lines, n_removed and ``removed`` spans for every row.

    Lines are split on line feeds and compared exactly. A window is any ``window_size`` consecutive
    lines that aren't all blank. Its first occurrence is the one with the lowest doc_id, then line
    number. A line is removed if any later occurrence covers it, even within the same document.
    Spans are zero-based, end-exclusive line ranges.

    A text shorter than a window is unchanged, and one with every line removed becomes empty. Null
    text stays null and has no lines. Null ids sort last, and texts that share an id are ordered by
    hash. Rows with the same id and text count as one document and get the same result. Other
    columns are ignored.
    """
    return _remove_duplicate_windows(
        docs.select("doc_id", "text"), window_size
    ).selectExpr(
        "doc.doc_id",
        "text",
        f"coalesce(array_size({_LINES}), 0L) AS n_lines",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "removed",
    )


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Replace each text with its ``dedup_lines`` result, preserving all rows and columns.

    If present, ``n_chars`` is recomputed for texts that changed.
    """
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", expr("if(size(removed) = 0, doc.n_chars, length(text))")
        )
    return (
        _remove_duplicate_windows(docs, window_size)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _remove_duplicate_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each ``doc``, its ``removed`` spans and remaining ``text``, shuffling texts once."""
    if window_size < 1:
        raise ValueError("A window needs at least one line")
    with ScratchDir(docs.sparkSession) as scratch:
        duplicates = _find_duplicate_windows(
            scratch.materialize(_hash_windows(docs, window_size))
        )
        spans = aggregate(
            duplicates, ["key"], removed=merge_spans("collect_set(line)", window_size)
        )
        spans = materialize(spans)
    remaining_text = rf"array_join({exclude_spans(_LINES, 'removed')}, '\n')"
    # The spans grow with the corpus, so never broadcast them. A hash join avoids sorting texts.
    return with_columns(
        lookup_join(with_doc_key(docs), spans.hint("shuffle_hash"), "key"),
        text=f"if(removed IS NULL, doc.text, {remaining_text})",
        removed="coalesce(removed, array())",
    )


def _hash_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the document key, start line and two hashes for each window.

    A large corpus has enough windows that a single 64-bit hash would produce collisions.
    """
    hash_expr = (
        "named_struct('line', i, 'hash', xxhash64(run), 'second_hash', xxhash64(1, run),"
        r" 'blank', NOT run RLIKE r'\S')"
    )
    window_expr = let(
        "run", rf"array_join(slice(lines, i + 1, {window_size}), '\n')", hash_expr
    )
    transform_expr = (
        f"transform({indices(f'size(lines) - {window_size - 1}')}, i -> {window_expr})"
    )
    windows_expr = let("lines", r"split(text, '\n')", transform_expr)
    texts = docs.selectExpr(f"{KEY} AS key", "text")
    return (
        texts.selectExpr("key", f"inline({windows_expr})")
        .filter("NOT blank")
        .drop("blank")
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window.

    The first occurrence is found with an aggregate, so partial aggregation collapses boilerplate
    before the shuffle. Frequent windows are salted in the join.
    """
    position = "struct(key, line)"
    stats = aggregate(
        windows, ["hash", "second_hash"], first=f"min({position})", copies="count(*)"
    )
    duplicates = stats.filter("copies > 1").selectExpr(
        "hash", "second_hash AS expected", "first"
    )
    joined = skew_aware_lookup(windows, duplicates, "hash", ["key", "line"])
    return joined.filter(f"second_hash = expected AND {position} != first")
