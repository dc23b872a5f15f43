"""Tests for table storage, batch publishing and catalog registration."""

from datetime import date
from pathlib import Path

import pytest

from strata.files import HadoopFileSystem
from strata.operators.schemas import MissingColumnsError
from strata.scratch import ScratchDir, materialize
from strata.storage.catalog import register
from strata.storage.layout import NULL_PARTITION, Layout
from tests.support import (
    crash_before_publishing,
    get_file_mtimes,
    make_df,
    reopen_lake,
    collect_rows,
)

LINES_SCHEMA = "basket bigint, line int, price int"
BY_BASKET = Layout(("basket", "line"), bucket_by=("basket",))
BY_MONTH = Layout(("id",), partition_by=("month",))
INITIAL_ROWS = [(basket, line, 1) for basket in [None, *range(20)] for line in (1, 2)]


@pytest.fixture
def lines(spark, lake):
    return lake.table("lines", BY_BASKET).overwrite(
        make_df(spark, LINES_SCHEMA, *INITIAL_ROWS)
    )


def test_upsert_rewrites_only_affected_buckets(spark, lines):
    original_mtimes = get_file_mtimes(lines.log.path)
    updates_df = make_df(spark, LINES_SCHEMA, (None, 1, 9), (None, 3, 9))
    updated = lines.upsert(
        updates_df, make_df(spark, "basket bigint, line int", (None, 2))
    )
    assert len(updated.partitions) == 4
    assert len(updated.differing_from(lines)) == 1
    assert collect_rows(updated.read()) == [
        (None, 1, 9),
        (None, 3, 9),
        *INITIAL_ROWS[2:],
    ]
    assert original_mtimes.items() <= get_file_mtimes(lines.log.path).items()
    assert collect_rows(lines.read()) == INITIAL_ROWS


def test_empty_batch_writes_nothing(spark, lines):
    assert lines.upsert(make_df(spark, LINES_SCHEMA)) is lines


def test_upsert_error_lists_missing_key_columns(spark, lines):
    with pytest.raises(MissingColumnsError, match="basket, line"):
        lines.upsert(make_df(spark, "price int", (1,)))
    with pytest.raises(MissingColumnsError, match="line"):
        lines.upsert(
            make_df(spark, LINES_SCHEMA), make_df(spark, "basket bigint", (1,))
        )


def test_key_lookup_prunes_only_non_matching_buckets(spark, lines):
    prefix_matches_df = lines.read_for(make_df(spark, "basket int", (7,), (7,)))
    assert collect_rows(prefix_matches_df) == [(7, 1, 1), (7, 2, 1)]
    assert len(prefix_matches_df.inputFiles()) == 1
    assert lines.read_for(make_df(spark, "line int", (2,))).count() == 21
    assert lines.read_for(make_df(spark, "basket bigint")).isEmpty()


def test_upsert_reports_added_and_removed_columns_without_data_loss(spark, lines):
    updated = lines.upsert(
        make_df(spark, "basket bigint, line int, note string", (0, 1, "gift"))
    )
    assert collect_rows(updated.read().filter("basket < 2 AND line = 1")) == [
        (0, 1, None, "gift"),
        (1, 1, 1, None),
    ]
    schema_changes = {
        (c["column_name"], c["change_type"]) for c in updated.note["column_changes"]
    }
    assert schema_changes == {("price", "REMOVED"), ("note", "ADDED")}


def test_column_type_change_rewrites_all_buckets(spark, lines):
    updated = lines.upsert(
        make_df(spark, "basket bigint, line int, price string", (0, 1, "free"))
    )
    assert collect_rows(updated.read().groupBy("price").count()) == [
        ("1", 41),
        ("free", 1),
    ]


def test_table_is_rebucketed_on_next_write(spark, lake, lines):
    table = reopen_lake(lake, buckets=9).table("lines", BY_BASKET)
    updated = table.upsert(make_df(spark, LINES_SCHEMA, (99, 1, 1)))
    assert updated.buckets == 9
    assert collect_rows(updated.read()) == [*INITIAL_ROWS, (99, 1, 1)]
    assert updated.read_for(make_df(spark, "basket bigint", (3,))).count() == 2


def test_upsert_moves_row_between_partitions_and_drops_empty_partition(spark, lake):
    schema = "id int, month int"
    table = lake.table("t", BY_MONTH).overwrite(
        make_df(spark, schema, (1, 1), (2, 2), (3, None))
    )
    updated = table.upsert(make_df(spark, schema, (1, 4), (5, None)))
    assert updated.partitions == {
        "month=2": 1,
        "month=4": 2,
        f"month={NULL_PARTITION}": 2,
    }
    updated.tidy()
    assert not Path(table.location("month=1")).exists()
    assert collect_rows(updated.read()) == [(1, 4), (2, 2), (3, None), (5, None)]


def test_table_is_repartitioned_by_month_on_next_write_with_correct_control_totals(
    spark, lake
):
    schema = "id int, day date, price int"
    may = date(2018, 5, 1)
    june = date(2018, 6, 1)
    lake.table("t", Layout(("id",))).overwrite(
        make_df(spark, schema, (1, may, 2), (2, None, None))
    )
    table = lake.table("t", Layout(("id",), month_of="day"), control="price")
    for day, month in [(may, "_month=201805"), (june, "_month=201806")]:
        table = table.upsert(make_df(spark, schema, (1, day, day.month)))
        assert {name.split("/")[0] for name in table.partitions} == {
            month,
            f"_month={NULL_PARTITION}",
        }
        assert collect_rows(table.read()) == [(1, day, day.month), (2, None, None)]
        assert table.totals == (2, day.month)


def test_deleting_all_rows_preserves_schema(spark, lines):
    updated = lines.upsert(make_df(spark, LINES_SCHEMA), lines.read())
    assert updated.partitions == {}
    assert updated.read().dtypes == lines.read().dtypes


def test_superseded_files_from_previous_application_are_listed_but_not_deleted(
    spark, lake, lines
):
    original_mtimes = get_file_mtimes(lines.log.path)
    updated = (
        reopen_lake(lake)
        .table("lines", BY_BASKET)
        .upsert(make_df(spark, LINES_SCHEMA, (0, 1, 9)))
    )
    updated.tidy()
    assert original_mtimes.items() <= get_file_mtimes(lines.log.path).items()
    (superseded,) = updated.superseded()
    with pytest.raises(PermissionError):
        updated.log.files.remove_own(*superseded)


def test_interrupted_write_leaves_table_unchanged(spark, lake, lines):
    with crash_before_publishing("lines"):
        lines.overwrite(make_df(spark, LINES_SCHEMA, (0, 1, 9)))
    assert (
        collect_rows(reopen_lake(lake).table("lines", BY_BASKET).read()) == INITIAL_ROWS
    )
    assert len(lines.log.abandoned_drafts()) == 1


def test_batch_number_cannot_be_published_twice(lake):
    log = lake.log("notes")
    log.publish(log.draft(), 1, by="first")
    with pytest.raises(FileExistsError):
        log.publish(log.draft(), 1, by="second")
    assert log.last().note == {"by": "first"}


def test_listing_handles_special_characters_and_skips_spark_hidden_paths(
    spark, tmp_path
):
    for name in ["a b,ç", "_bucket=1", "_draft-1", ".crc"]:
        (tmp_path / name).mkdir()
    fs = HadoopFileSystem(spark, str(tmp_path))
    assert list(fs.children(str(tmp_path))) == ["_bucket=1", "a b,ç"]
    assert (
        fs.children(f"{tmp_path}/_draft-1") == fs.children(f"{tmp_path}/absent") == {}
    )


@pytest.mark.parametrize("layout", [BY_MONTH, Layout(("id",))])
def test_register_points_catalog_at_current_table_version(spark, lake, layout):
    schema = "id int, month int"
    table = lake.table("t", layout).overwrite(make_df(spark, schema, (1, 1), (2, None)))
    register(table, "followed", "storage_tests")
    table = table.upsert(make_df(spark, schema, (1, 3)))
    register(table, "followed", "storage_tests")
    assert collect_rows(spark.table("storage_tests.followed"), "id", "month") == [
        (1, 3),
        (2, None),
    ]
    register(table.overwrite(make_df(spark, schema)), "followed", "storage_tests")
    assert spark.table("storage_tests.followed").isEmpty()


def test_catalog_entry_is_altered_rather_than_dropped(spark, lines):
    register(lines, "altered", "storage_tests")
    spark.sql("ALTER TABLE storage_tests.altered SET TBLPROPERTIES ('team' = 'sales')")
    updates_df = make_df(spark, f"{LINES_SCHEMA}, note string", (0, 1, 9, "gift"))
    register(lines.upsert(updates_df), "altered", "storage_tests")
    assert collect_rows(
        spark.table("storage_tests.altered"), "count(*)", "max(note)"
    ) == [(42, "gift")]
    assert (
        spark.sql("SHOW TBLPROPERTIES storage_tests.altered ('team')").first().value
        == "sales"
    )


def test_register_does_not_overwrite_unrelated_table_with_same_name(spark, lines):
    spark.sql("CREATE DATABASE IF NOT EXISTS storage_tests")
    spark.range(3).write.saveAsTable("storage_tests.taken")
    with pytest.raises(FileExistsError):
        register(lines, "taken", "storage_tests")
    assert spark.table("storage_tests.taken").count() == 3


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(checkpoint_dir in path for path in files)


def test_scratch_cleanup_deletes_only_its_own_directory(spark):
    unrelated_df = materialize(spark.range(3))
    with ScratchDir(spark) as scratch:
        assert scratch.materialize(spark.range(2)).count() == 2
    assert not Path(scratch.folder).exists()
    assert unrelated_df.count() == 3
