"""Read CSV files as numbered lines, from listings that include their content or from a folder."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from strata.functions import csv_text
from strata.operators.frames import with_columns
from strata.scratch import materialize
from strata.sources import landing

LISTING_KEY = ("file_path", "loaded_at")
VERSION_KEY = (*LISTING_KEY, "sha256")
LINE_COLUMNS = (*VERSION_KEY, "width", "names", "places", "line_no", "line")

# Lines are shuffled in blocks of this size so that a large file is parsed in parallel.
BLOCK_LINES = 1000

# Filters any DataFrame with the VERSION_KEY columns to the rows of the selected files.
FileSelector = Callable[[DataFrame], DataFrame]


class CsvFiles(NamedTuple):
    """Listed CSV files, with one row per file in ``versions``.

    ``lines`` returns the non-empty lines of the selected files, with the header as line 0. Each
    line includes the header's field count (``width``), its distinct ``names`` and the 1-based
    positions of their first occurrences (``places``). Each file is hashed once because
    ``versions`` is materialized, and only selected files are split into lines.
    """

    versions: DataFrame
    lines: Callable[[FileSelector], DataFrame]


def from_listings(listings: DataFrame) -> CsvFiles:
    """Read the ``.csv`` files from listings with ``file_path``, ``loaded_at`` and ``content``."""
    files = listings.filter("endswith(file_path, '.csv')")
    versions = materialize(
        files.selectExpr(*LISTING_KEY, "sha2(content, 256) AS sha256")
    )

    def read_lines(select_files: FileSelector) -> DataFrame:
        return _explode_numbered_lines(
            _split_into_blocks(files.join(select_files(versions), list(LISTING_KEY)))
        )

    return CsvFiles(versions, read_lines)


def from_folder(
    spark: SparkSession,
    folder: str,
    loaded_at: datetime,
    split_bytes: int = landing.SPLIT_BYTES,
) -> CsvFiles:
    """Read the ``.csv`` files under ``folder``, regardless of name or size.

    Unselected files are not reopened after hashing. Selected files are parsed in parallel splits.
    """
    listings = landing.list_files(spark, folder, ".csv", loaded_at)
    files = materialize(landing.with_file_metadata(listings, split_bytes))

    def read_lines(select_files: FileSelector) -> DataFrame:
        splits = landing.read_split_contents(select_files(files))
        return _explode_numbered_lines(
            with_columns(splits, block=csv_text.non_empty_lines("content"))
        )

    return CsvFiles(files.select(*VERSION_KEY), read_lines)


def _split_into_blocks(files: DataFrame) -> DataFrame:
    file_lines = files.selectExpr(*VERSION_KEY, f"{csv_text.lines('content')} AS lines")
    blocks = with_columns(file_lines, header="get(lines, 0)").selectExpr(
        *VERSION_KEY,
        "header",
        f"""inline(transform(sequence(0, greatest(size(lines) - 1, 0), {BLOCK_LINES}), start ->
            named_struct('start', start, 'block', slice(lines, start + 1, {BLOCK_LINES}))))""",
    )
    return blocks.hint("rebalance", *LISTING_KEY, "start")


def _explode_numbered_lines(blocks: DataFrame) -> DataFrame:
    """Explode each ``block`` into lines numbered from ``start``, with ``header`` metadata."""
    blocks_with_metadata = with_columns(
        with_columns(blocks, header=csv_text.fields("header")),
        width="size(header)",
        names="array_distinct(header)",
        places="transform(array_distinct(header), n -> CAST(array_position(header, n) AS int))",
    )
    lines = blocks_with_metadata.selectExpr(
        "*", "posexplode(block) AS (position, line)"
    )
    return with_columns(lines, line_no="CAST(start + position AS bigint)").select(
        *LINE_COLUMNS
    )
