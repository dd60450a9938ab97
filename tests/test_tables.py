"""Test validated table writes: overwrite semantics, constraint enforcement and crash recovery."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from grainhouse import ConstraintViolation, Table, TableSpec
from grainhouse.sources.files import HadoopPath
from grainhouse.sources.scratch import IterationState, materialize, scratch_block
from grainhouse.sources.tables import IncompleteWriteError
from tests.comparing import list_data_files, measured, collect_sorted_rows

SPEC = TableSpec(
    "scores",
    {"id": "string", "year": "int", "tier": "string"},
    key=("id", "year"),
    partition_by="year",
    domains={"tier": ("gold", "iron")},
)
SCHEMA = "id string, year int, tier string"
EXISTING_ROWS = [("a", 1, "gold"), ("a", 2, None), ("b", 2, "iron"), ("c", 3, "iron")]

WRITE_METHODS = {
    "append": Table.append,
    "append_new": Table.append_new,
    "upsert": Table.upsert,
    "overwrite": Table.overwrite,
    "overwrite_partitions": Table.overwrite_partitions,
    "overwrite_one_partition": lambda table, df: table.overwrite_partitions(df, [2]),
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture
def table(warehouse, frame):
    table = warehouse.table(SPEC)
    table.overwrite(frame(SCHEMA, EXISTING_ROWS))
    return table


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "warehouse" / SPEC.name


def test_unwritten_table_is_empty(warehouse):
    table = warehouse.table(SPEC)
    assert (table.read().dtypes, table.read().count(), table.latest()) == (
        list(SPEC.columns.items()),
        0,
        None,
    )


def test_reads_by_partition_and_by_key(table):
    assert collect_sorted_rows(table.snapshot(2)) == EXISTING_ROWS[1:3]
    assert all("year=2" in path for path in table.snapshot(2).inputFiles())
    assert collect_sorted_rows(table.lookup(id="a")) == EXISTING_ROWS[:2]
    assert (table.periods(), table.latest(), table.snapshot(9).count()) == (
        [1, 2, 3],
        3,
        0,
    )


def test_columns_are_matched_by_name_and_cast(warehouse, frame):
    table = warehouse.table(SPEC)
    table.append(
        frame("tier string, extra int, year bigint, id bigint", [("gold", 0, 1, 2**62)])
    )
    assert collect_sorted_rows(table.read()) == [(str(2**62), 1, "gold")]


@pytest.mark.parametrize("write", WRITE_METHODS)
@pytest.mark.parametrize(
    ("offenders", "complaint"),
    [
        ([(None, 2, "gold")], "null key"),
        ([("x", 2, "gold"), ("x", 2, "iron")], 'repeated key at {"id":"x","year":2}'),
        ([("x", 2, "Gold")], "unknown tier"),
    ],
)
def test_constraint_violation_aborts_write_and_leaves_table_unchanged(
    table, frame, folder, write, offenders, complaint
):
    files_before = list_data_files(folder.parent)
    with pytest.raises(ConstraintViolation) as exc_info:
        WRITE_METHODS[write](table, frame(SCHEMA, [("fine", 2, "gold"), *offenders]))
    assert complaint in str(exc_info.value)
    assert {
        path
        for path in list_data_files(folder.parent)
        if "_temporary" not in path.parts
    } == files_before
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


@pytest.mark.parametrize("write", WRITE_METHODS)
def test_rejected_first_write_leaves_table_empty(warehouse, frame, write):
    table = warehouse.table(SPEC)
    with pytest.raises(ConstraintViolation):
        WRITE_METHODS[write](
            table, frame(SCHEMA, [("fine", 2, "gold"), ("x", 2, "tin")])
        )
    assert (table.read().count(), table.latest()) == (0, None)


def test_rows_filtered_out_by_join_are_not_validated(table, frame):
    df = frame(SCHEMA, [("x", 1, "tin"), (None, 1, "gold"), ("y", 5, "gold")])
    table.overwrite(df.join(frame("year int", [(5,)]), "year"))
    assert collect_sorted_rows(table.read()) == [("y", 5, "gold")]


def test_partition_overwrite_preserves_other_partitions(table, frame, folder):
    files_before = list_data_files(folder / "year=1")
    table.overwrite_partitions(frame(SCHEMA, [("x", 2, "gold"), ("x", 4, "gold")]))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, "gold"),
        ("c", 3, "iron"),
        ("x", 2, "gold"),
        ("x", 4, "gold"),
    ]
    assert list_data_files(folder / "year=1") == files_before


def test_partition_overwrite_clears_target_partitions_without_new_rows(table, frame):
    table.overwrite_partitions(frame(SCHEMA, [("x", 2, "gold")]), [1, 2])
    table.overwrite_partitions(frame(SCHEMA, []), [3])
    assert collect_sorted_rows(table.read()) == [("x", 2, "gold")]


def test_partition_overwrite_rejects_row_outside_target_partitions(table, frame):
    with pytest.raises(ConstraintViolation, match="outside"):
        table.overwrite_partitions(frame(SCHEMA, [("x", 3, "gold")]), [2])


def test_table_can_be_overwritten_from_itself(table):
    table.overwrite(table.read().filter("year = 2").withColumn("year", lit(7)))
    assert collect_sorted_rows(table.read()) == [("a", 7, None), ("b", 7, "iron")]


def test_upsert_inserts_updates_and_preserves_unmatched_rows(table, frame, folder):
    files_before = list_data_files(folder / "year=1")
    for _ in range(2):
        table.upsert(frame(SCHEMA, [("b", 2, None), ("x", 4, "gold")]))
        assert collect_sorted_rows(table.read()) == [
            *EXISTING_ROWS[:2],
            ("b", 2, None),
            EXISTING_ROWS[3],
            ("x", 4, "gold"),
        ]
    assert list_data_files(folder / "year=1") == files_before


def test_upsert_moves_row_when_partition_value_changes(warehouse, frame):
    table = warehouse.table(replace(SPEC, key=("id",)))
    table.upsert(frame(SCHEMA, [("a", 1, "gold"), ("b", None, "gold")]))
    table.upsert(frame(SCHEMA, [("a", 2, "iron")]))
    assert collect_sorted_rows(table.read()) == [("a", 2, "iron"), ("b", None, "gold")]


def test_append_preserves_existing_rows_and_quarantines_duplicates_once(
    table, warehouse, frame, folder
):
    quarantine = warehouse.table(
        TableSpec(
            "rejects", {**SPEC.columns, "reason": "string"}, key=tuple(SPEC.columns)
        )
    )
    files_before = list_data_files(folder)
    for _ in range(2):
        table.append(frame(SCHEMA, [("b", 2, "gold"), ("x", 2, "gold")]), quarantine)
        assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, ("x", 2, "gold")]
        assert collect_sorted_rows(quarantine.read()) == [
            ("b", 2, "gold", "duplicate_key")
        ]
    assert files_before < list_data_files(folder)


def test_append_does_not_commit_temp_files_from_killed_job(table, frame, folder):
    batch_df = frame(SCHEMA, [("x", 2, "gold")])
    batch_df.write.partitionBy("year").parquet(
        str(folder / "_temporary" / "0" / "task_of_a_killed_job")
    )
    table.append(batch_df)
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, ("x", 2, "gold")]


def test_nullable_key_uses_null_safe_equality(warehouse, frame):
    table = warehouse.table(replace(SPEC, nullable_key=True))
    for tier in ("gold", "iron"):
        table.append(frame(SCHEMA, [(None, None, tier)]))
    assert collect_sorted_rows(table.read()) == [(None, None, "gold")]


def test_load_id_is_applied_only_once(table, frame):
    table.overwrite(frame(SCHEMA, EXISTING_ROWS[:1]), load_id="batch-1")
    table.overwrite(frame(SCHEMA, EXISTING_ROWS[1:]), load_id="batch-1")
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS[:1]


def test_interrupted_upsert_recovers_without_data_loss(
    table, warehouse, frame, monkeypatch
):
    original_write = Table._write

    def truncate_then_fail(self, df, target):
        original_write(self, df.limit(0), target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_write", truncate_then_fail)
        table.upsert(frame(SCHEMA, [("x", 2, "gold")]))
    with pytest.raises(IncompleteWriteError):
        warehouse.read(SPEC)
    assert collect_sorted_rows(warehouse.table(SPEC).read()) == [
        *EXISTING_ROWS,
        ("x", 2, "gold"),
    ]

    table.overwrite_partitions(frame(SCHEMA, []), [2])
    assert collect_sorted_rows(warehouse.table(SPEC).read()) == [
        EXISTING_ROWS[0],
        EXISTING_ROWS[3],
    ]


@pytest.mark.parametrize(
    "mistake",
    [{"key": ("nobody",)}, {"partition_by": "id"}, {"domains": {"rank": (1,)}}],
)
def test_invalid_table_spec_is_rejected(mistake):
    with pytest.raises(ValueError):
        replace(SPEC, **mistake)


def test_partition_overwrite_rejects_key_present_in_retained_partition(
    warehouse, frame
):
    table = warehouse.table(replace(SPEC, key=("id",)))
    table.overwrite_partitions(frame(SCHEMA, [("a", 1, "gold"), ("b", None, "gold")]))
    for duplicate_key, partitions in (("a", [2]), ("b", None)):
        with pytest.raises(ConstraintViolation, match="repeated key"):
            table.overwrite_partitions(
                frame(SCHEMA, [(duplicate_key, 2, "iron")]), partitions
            )
    table.overwrite_partitions(frame(SCHEMA, [("a", 2, "iron")]), [1, 2])
    assert collect_sorted_rows(table.read()) == [("a", 2, "iron"), ("b", None, "gold")]


def test_overwrite_writes_each_row_once(spark, table):
    with measured(spark) as io_metrics:
        table.overwrite(table.read())
    assert io_metrics["wrote"] == len(EXISTING_ROWS)


def test_delete_rewrites_only_affected_partitions(table, frame, folder):
    files_before = list_data_files(folder / "year=3")
    assert table.delete(frame("id string", [("a",), (None,), ("unknown",)])) == {
        1: 1,
        2: 1,
    }
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS[2:]
    assert list_data_files(folder / "year=3") == files_before


def test_iteration_state_uses_shared_checkpoint_dir_and_deletes_stale_data(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    state = IterationState()
    df = state.extend(session.range(1))
    for _ in range(3):
        df = state.replace(df.union(state.extend(df)))
    assert (df.count(), len(list(tmp_path.iterdir()))) == (8, 1)


def test_scratch_block_cleans_up_its_own_files_even_on_failure(spark):
    def is_materialized(df):
        return HadoopPath(spark, df.inputFiles()[0]).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_block():
        with pytest.raises(OSError, match="lost"), scratch_block():
            inner_df = materialize(unscoped_df)
            raise OSError("lost")
        outer_df = materialize(unscoped_df)
        assert is_materialized(outer_df) and not is_materialized(inner_df)
    assert is_materialized(unscoped_df) and not is_materialized(outer_df)
