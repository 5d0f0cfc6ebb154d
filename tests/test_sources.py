from pathlib import Path

import pytest
from tests.comparing import collect_tuples
from tillhouse.errors import ConcurrentWrite, SchemaConflict
from tillhouse.operators.frames import constant_frame
from tillhouse.session import map_concurrently
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.folders import Journal
from tillhouse.sources.scratch import (
    materialize,
    releasing_scratch,
    create_scratch_folder,
    staged,
)
from tillhouse.sources.warehouse import Warehouse

NOTES = TableSpec(
    "notes", "id bigint, part string", partition_by="part", cluster_by=("id",)
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(NOTES)


@pytest.fixture
def notes(spark):
    return lambda *rows: constant_frame(spark, rows, NOTES.columns)


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint"), ("part", "string")]
    assert table.read().isEmpty()


def test_readers_see_previous_snapshot_until_draft_is_published(table, notes):
    table.overwrite(notes((1, "a")))
    snapshot_df = table.read()
    draft = table.draft(notes((2, "a")), replacing=None)
    assert collect_tuples(table.read()) == [(1, "a")]
    table.publish(draft)
    table.publish(draft)
    assert collect_tuples(table.read()) == [(2, "a")]
    assert collect_tuples(snapshot_df) == [(1, "a")]


def test_failed_write_leaves_table_unchanged(spark, table, notes):
    table.overwrite(notes((1, "a")))
    with pytest.raises(Exception, match="half way"):
        table.overwrite(
            spark.range(100).selectExpr(
                "id", "IF(id = 70, raise_error('half way'), 'a') AS part"
            )
        )
    assert collect_tuples(table.read()) == [(1, "a")]


def test_publishing_draft_fails_after_concurrent_write(spark, warehouse, table, notes):
    draft = table.draft(notes((1, "a")), replacing=None)
    Warehouse(spark, warehouse.folder.path).table(NOTES).overwrite(notes((2, "b")))
    with pytest.raises(ConcurrentWrite):
        table.publish(draft)
    assert collect_tuples(table.read()) == [(2, "b")]


def test_partition_overwrite_handles_special_values_and_empty_replacements(
    table, notes
):
    special_value = "manual__2026-03-01T20:00:00+00:00 a=b/%41"
    table.overwrite(notes((1, "007"), (2, None), (3, special_value), (4, "gone")))
    assert collect_tuples(table.read([None, special_value])) == [
        (2, None),
        (3, special_value),
    ]
    table.publish(table.draft(notes((5, None), (6, "007")), replacing=[None, "gone"]))
    assert collect_tuples(table.read()) == [
        (1, "007"),
        (3, special_value),
        (5, None),
        (6, "007"),
    ]
    assert table.changed_between(1, 2) == {None, "gone", "007"}


def test_schema_evolution_adds_columns_and_rejects_type_changes(table, notes):
    table.overwrite(notes((1, "a")))
    table.append(notes((2, "a")).selectExpr("*", "'x' AS `select`"))
    assert collect_tuples(table.read()) == [(1, "a", None), (2, "a", "x")]
    with pytest.raises(SchemaConflict, match="notes.id"):
        table.append(notes((3, "a")).selectExpr("CAST(id AS STRING)", "part"))


def test_external_data_is_read_in_place_and_not_modified(spark, table, notes, tmp_path):
    notes((1, "a"), (2, "b")).write.parquet(str(tmp_path / "old"))
    table.adopt(str(tmp_path / "old"))
    table.append(notes((3, "a")))
    assert collect_tuples(table.read(["a"])) == [(1, "a"), (3, "a")]
    table.overwrite(notes())
    assert table.read().isEmpty()
    assert spark.read.parquet(str(tmp_path / "old")).count() == 2


def test_external_data_partitions_can_be_replaced_individually(table, notes, tmp_path):
    notes((1, "a"), (2, "b"), (3, None), (4, "")).write.parquet(str(tmp_path / "old"))
    table.adopt(str(tmp_path / "old"))
    table.publish(table.draft(notes((5, "a")), replacing=["a"]))
    table.publish(table.draft(notes(), replacing=[None]))
    assert collect_tuples(table.read()) == [(2, "b"), (5, "a")]
    assert [table.changed_between(1, 2), table.changed_between(2, 3)] == [{"a"}, {None}]
    assert table.read(version=1).count() == 4


def test_reading_corrupt_file_fails(table, notes):
    table.overwrite(notes((1, "a")).selectExpr("*", "'first' AS remark"))
    # Deliberately corrupt the data file.
    data_file = Path(table.read().inputFiles()[0].removeprefix("file://"))
    data_file.write_bytes(data_file.read_bytes().replace(b"first", b"worst", 1))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_journal_finds_latest_entry_from_any_writer(warehouse):
    reader = Journal(warehouse.folder / "journal")
    for number in range(1, 20):
        writer = Journal(warehouse.folder / "journal")
        assert writer.latest_number() == number - 1
        writer.add(number, {"number": number})
        if number % 6 == 0:
            assert reader.read(reader.latest_number()) == {"number": number}


def test_unused_folders_exclude_retained_versions(table, notes):
    table.overwrite(notes((1, "a"), (2, "b")))
    table.publish(table.draft(notes((3, "a")), replacing=["a"]))
    assert table.unused_folders([table.state(1)]) == []
    assert [Path(path).name for path in table.unused_folders([])] == ["part=a"]


def test_cleanup_deletes_only_folders_published_by_same_table_instance(
    spark, warehouse, table, notes
):
    Warehouse(spark, warehouse.folder.path).table(NOTES).overwrite(
        notes((0, "earlier run"))
    )
    table.overwrite(notes((1, "a"), (2, "b")))
    table.publish(table.draft(notes((3, "a")), replacing=["a"]))
    table.draft(notes((4, "unpublished")), replacing=())
    table.free_own_folders([table.state(2)])
    assert collect_tuples(table.rows_on_storage(), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    table.free_own_folders([])
    assert collect_tuples(table.rows_on_storage(), "id") == [(0,), (2,), (3,), (4,)]
    assert collect_tuples(table.read()) == [(2, "b"), (3, "a")]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "any").path.startswith(checkpoint_dir)
    assert files and not any(path.exists() for path in files)


def test_scratch_cleanup_deletes_only_files_materialized_in_scope_across_threads(spark):
    outer_df = materialize(spark.range(1))
    with releasing_scratch():
        scoped_files = map_concurrently(
            spark, lambda size: materialize(spark.range(size)).inputFiles(), [1, 2]
        )
    assert not any(
        Path(uri.removeprefix("file://")).exists()
        for uris in scoped_files
        for uri in uris
    )
    assert outer_df.count() == 1
