from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from threading import Barrier

import pytest
from pyspark.sql.types import StructType

from claimlake.errors import (
    ClaimlakeError,
    ConcurrentRunError,
    MissingInputError,
    NameConflictError,
)
from claimlake.operators.shaping import create_literal_df
from claimlake.schemas import BIGINT, TEXT, column
from claimlake.sources.layout import Definition
from claimlake.sources.stored import Snapshot
from claimlake.sources.warehouse import MARTS, RAW

NOTES_DEFINITION = Definition(
    StructType(
        [column("year", BIGINT, "The note's year"), column("note", TEXT, "A \\ note")]
    ),
    "Notes per year",
    part_by="year",
)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_literal_df(spark, rows, NOTES_DEFINITION.schema)


def collect_notes(df) -> list[str]:
    return sorted(row.note for row in df.collect())


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingInputError):
        table.read()


def test_partition_overwrite_preserves_other_partition_files(table, notes):
    first_snapshot = table.replace(
        notes((1, "a"), (2, "b"), (3, "c"), (None, "d")), NOTES_DEFINITION, seen=1
    )
    second_snapshot = table.replace_parts(notes((2, "e")), [2, 3], more=2)
    assert collect_notes(table.read()) == ["a", "d", "e"]
    assert collect_notes(table.read(parts=[2])) == ["e"]
    assert len(first_snapshot.folders.keys() & second_snapshot.folders.keys()) == 2
    assert (second_snapshot.row_count, second_snapshot.marks) == (
        3,
        {"seen": 1, "more": 2},
    )
    assert collect_notes(table.read(first_snapshot)) == ["a", "b", "c", "d"]


def test_failed_write_leaves_table_unchanged(spark, table, notes):
    table.replace(notes((1, "a")), NOTES_DEFINITION)
    failing_df = spark.range(8).selectExpr(
        "id AS year", "if(id = 7, raise_error('bad'), '') AS note"
    )
    with pytest.raises(Exception, match="bad"):
        table.replace(failing_df)
    assert collect_notes(table.read()) == ["a"]


def test_commit_from_stale_version_is_rejected(table, notes):
    table.create(NOTES_DEFINITION)
    base_version = table.latest()
    staged_snapshot = table.stage(notes((1, "slow")), NOTES_DEFINITION)
    table.append(notes((1, "fast")))
    with pytest.raises(ConcurrentRunError):
        table.publish(staged_snapshot, "replace", base_version)
    with pytest.raises(ConcurrentRunError):
        table.replace_parts(notes((1, "merged from a stale read")), [1], base_version)
    assert collect_notes(table.read()) == ["fast"]


def test_exactly_one_concurrent_writer_commits(table):
    barrier = Barrier(2)

    def try_commit(writer: str) -> str | None:
        base_version = table.latest()
        barrier.wait()
        try:
            return table.publish(
                Snapshot(NOTES_DEFINITION, marks={"by": writer}), "race", base_version
            ).marks["by"]
        except ConcurrentRunError:
            return None

    with ThreadPoolExecutor(2) as pool:
        for _ in range(100):
            assert list(filter(None, pool.map(try_commit, "ab"))) == [
                table.marks()["by"]
            ]
    assert table.latest().number == 100


def test_append_never_rewrites_existing_files(table, notes):
    table.create(NOTES_DEFINITION)
    expected_dirs = []
    for i in range(30):
        *existing_dirs, new_dir = table.append(notes((1, f"{i:02}"))).folders
        assert existing_dirs == expected_dirs
        expected_dirs.append(new_dir)
    assert collect_notes(table.read()) == [f"{i:02}" for i in range(30)]


def test_catalog_reflects_table_changes_and_comments(spark, warehouse, notes):
    table = warehouse.table(MARTS, "notes")
    table.create(NOTES_DEFINITION)
    assert collect_notes(spark.table(table.catalog_name)) == []
    table.append(notes((1, "a"), (2, "b")))
    assert dict(spark.table(table.catalog_name).collect()) == {"a": 1, "b": 2}
    table.replace_parts(notes((2, "c")), [2])
    assert collect_notes(spark.table(table.catalog_name)) == ["a", "c"]
    assert (
        spark.catalog.getTable(table.catalog_name).description
        == NOTES_DEFINITION.comment
    )
    columns = spark.catalog.listColumns(table.catalog_name)
    assert [col.description for col in columns] == ["The note's year", "A \\ note"]
    table.drop()
    assert not spark.catalog.tableExists(table.catalog_name)


def test_second_warehouse_cannot_overwrite_catalog_entries(
    spark, warehouse, notes, tmp_path
):
    live_table = warehouse.table(MARTS, "notes")
    live_table.replace(notes((1, "live")), NOTES_DEFINITION)
    sandbox_table = replace(warehouse, root=str(tmp_path / "sandbox")).table(
        MARTS, "notes"
    )
    with pytest.raises(NameConflictError):
        sandbox_table.replace(notes((1, "sandbox")), NOTES_DEFINITION)
    assert (
        collect_notes(spark.table(live_table.catalog_name)) == ["live"]
        and not sandbox_table.exists()
    )


def test_managed_table_with_same_name_is_never_dropped(spark, warehouse, notes):
    warehouse.table(MARTS, "other").create(NOTES_DEFINITION)
    table = warehouse.table(MARTS, "notes")
    notes((1, "foreign")).write.saveAsTable(table.catalog_name)
    with pytest.raises(NameConflictError):
        table.create(NOTES_DEFINITION)
    assert collect_notes(spark.table(table.catalog_name)) == ["foreign"]


def test_writes_to_clone_and_source_are_isolated(warehouse, notes, tmp_path):
    sandbox = replace(warehouse, root=str(tmp_path / "sandbox"), in_catalog=False)
    source = warehouse.table(MARTS, "notes")
    clone = sandbox.table(MARTS, "notes")
    source.replace(notes((1, "a")), NOTES_DEFINITION)
    assert warehouse.clone_into(sandbox) == [(MARTS, "notes")]
    assert clone.read().collect() == source.read().collect()
    assert clone.snapshot().folders.keys().isdisjoint(source.snapshot().folders)
    clone.append(notes((1, "in sandbox")))
    source.replace(notes((1, "in production")))
    assert warehouse.clone_into(sandbox) == []
    assert collect_notes(clone.read()) == ["a", "in sandbox"]
    assert collect_notes(source.read()) == ["in production"]


@pytest.mark.parametrize(
    "definition",
    [NOTES_DEFINITION, replace(NOTES_DEFINITION, bucket_by="note", buckets=2)],
)
def test_clone_deep_copies_data_and_metadata(warehouse, notes, tmp_path, definition):
    sandbox = replace(warehouse, root=str(tmp_path / "sandbox"), in_catalog=False)
    df = notes((1, "a"), (1, "a"), (2, "b"), (None, "c"))
    source_snapshot = warehouse.table(MARTS, "notes").replace(df, definition, seen=7)
    warehouse.table(MARTS, "empty").create(definition)
    warehouse.clone_into(sandbox)
    clone = sandbox.table(MARTS, "notes")
    clone_snapshot = clone.snapshot()
    assert all(folder.startswith(clone.path) for folder in clone_snapshot.folders)
    assert (clone_snapshot.definition, clone_snapshot.marks) == (
        definition,
        {"seen": 7},
    )
    assert clone_snapshot.rows_by_part() == source_snapshot.rows_by_part()
    assert collect_notes(clone.read()) == ["a", "a", "b", "c"]
    assert sandbox.table(MARTS, "empty").read().isEmpty()


@pytest.mark.parametrize(
    "target, isolated, name",
    [("dev", True, "dev_marts"), ("dev", False, "marts"), ("prod", True, "marts")],
)
def test_layers_are_prefixed_when_isolated_outside_production(
    warehouse, target, isolated, name
):
    target_warehouse = replace(warehouse, target=target, schema_isolation=isolated)
    assert (target_warehouse.layer_name(RAW), target_warehouse.layer_name(MARTS)) == (
        RAW,
        name,
    )


def test_rejects_path_traversal_and_sql_injection_in_names(warehouse):
    with pytest.raises(ClaimlakeError):
        warehouse.table(MARTS, "../elsewhere")
    with pytest.raises(ClaimlakeError):
        replace(warehouse, target="dev; DROP")
