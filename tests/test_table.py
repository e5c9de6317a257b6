"""Tests for versioned, partitioned Parquet tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from snaplake.session import create_local_df, scoped_conf
from snaplake.sources import table as table_module
from snaplake.sources.table import Table
from tests.comparison import assert_same_rows

SCHEMA = "state string, value int"
PARTITION_VALUES = [
    None,
    "",
    " A",
    "A",
    "a",
    "01",
    "1",
    "NULL",
    "a/b",
    "x=y",
    "5%2F",
    ".",
    "..",
    "_x",
    "São Paulo",
    "*",
]
PARTITION_VALUES += ["__HIVE_DEFAULT_PARTITION__", "long" * 500]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), ["state"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.mark.parametrize(
    "states", [PARTITION_VALUES, ["01", "02"], []], ids=["awkward", "numeric", "empty"]
)
def test_round_trip_preserves_partition_values_and_column_order(table, rows, states):
    values = [(state, index) for index, state in enumerate(states)]
    table.replace(rows(*values))
    assert table.read().dtypes == [("state", "string"), ("value", "int")]
    assert_same_rows(table.read(), values)


def test_read_prunes_unselected_partitions(table, rows):
    table.replace(rows(*((state, 0) for state in PARTITION_VALUES)))
    for unselected_file in Path(table.root).glob("*/state=[A1]/*.parquet"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        unselected_file.write_bytes(b"not parquet at all")
    selected_states = [None, "", "01", "a/b"]
    assert_same_rows(
        table.read(state=[*selected_states, "absent"]),
        [(state, 0) for state in selected_states],
    )


def test_replace_accepts_dataframe_derived_from_same_table(table, rows):
    table.replace(rows(("A", 1), ("B", 2)))
    table.replace(table.read().replace("A", "B"))
    assert_same_rows(table.read(), [("B", 1), ("B", 2)])
    assert all("/state=B/" in path for path in table.read().inputFiles())


def test_failed_write_preserves_previous_version(table, rows):
    table.replace(rows(("A", 1)), step=1)
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr("state", "CAST(state AS INT) AS value"), step=2
        )
    assert_same_rows(table.read(), [("A", 1)])
    assert table.mark("step") == 1


def test_in_progress_write_is_not_listed_as_unused(spark, table, rows):
    table.replace(rows(("A", 1)))
    unused_before_commit = []
    Table(
        spark,
        table.root,
        ["state"],
        lambda: unused_before_commit.extend(table.unused_folders()),
    ).replace(rows(("A", 2)))
    assert unused_before_commit == []
    assert [
        Path(folder).name.partition("-")[0] for folder in table.unused_folders()
    ] == ["write=1"]


def test_replace_partitions_preserves_files_of_other_partitions(table, rows):
    table.replace(rows(("kept", 1), ("changed", 2), (None, 3)))
    files_before = set(table.read().inputFiles())
    table.replace_partitions(rows(("changed", 4), ("new", 5)), covering=rows((None, 0)))
    assert_same_rows(table.read(), [("kept", 1), ("changed", 4), ("new", 5)])
    assert [
        Path(path).parent.name for path in files_before & set(table.read().inputFiles())
    ] == ["state=kept"]
    assert [Path(path).name for path in table.unused_folders()] == [
        "state=__HIVE_DEFAULT_PARTITION__",
        "state=changed",
    ]


def test_changes_above_partition_limit_fall_back_to_full_rewrite(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_NAMED_PARTITIONS", 1)
    table.replace(rows(("kept", 1), ("changed", 2), (None, 3), ("", 3)))
    table.replace_partitions(
        rows(("changed", 4), ("new", 5)), covering=rows((None, 0), ("", 0))
    )
    table.update_partitions(
        rows(("new", 0), ("changed", 0)), lambda df: df.filter("value <> 5")
    )
    assert_same_rows(table.read(), [("kept", 1), ("changed", 4)])
    assert len(table.folders()) == 1


def test_remove_superseded_deletes_only_folders_written_by_same_instance(
    spark, table, rows
):
    Table(spark, table.root, ["state"]).replace(rows(("A", 0)))
    table.replace(rows(("A", 1), ("B", 1)))
    same_prefix_folder = Path(table.folders()[0] + "_old")
    same_prefix_folder.mkdir()
    for value in (2, 3):
        table.replace_partitions(rows(("A", value)))
    assert [
        Path(folder).name for folder in table.remove_superseded(keep_versions=2)
    ] == ["state=A"]
    assert [len(table.remove_superseded()) for _ in range(2)] == [1, 0]
    assert [
        Path(folder).name.partition("-")[0] for folder in table.unused_folders()
    ] == ["write=1"]
    assert same_prefix_folder.exists()
    assert_same_rows(table.read(), [("A", 3), ("B", 1)])


def test_append_preserves_rows_and_marks_and_rejects_schema_mismatch(table, rows):
    table.append(rows(("A", 1)), first=True)
    table.append(rows(("A", 1)), second=True)
    with pytest.raises(ValueError, match="columns"):
        table.append(rows(("A", 1)).drop("value"))
    assert_same_rows(table.read(), [("A", 1), ("A", 1)])
    assert table.version().marks == {"first": True, "second": True}


def test_concurrent_writer_fails_on_conflict_then_reads_committed_version(
    spark, table, rows
):
    table.replace(rows(("A", 0)))
    slow_writer = Table(
        spark,
        table.root,
        ["state"],
        before_commit=lambda: table.replace(rows(("A", 1))),
    )
    with pytest.raises(FileExistsError):
        slow_writer.replace(rows(("A", 2)))
    assert_same_rows(slow_writer.read(), [("A", 1)])


def test_adopted_files_are_read_in_place_and_not_modified(table, rows, tmp_path):
    existing_path = tmp_path / "existing"
    rows(("01", 1), ("02", 2)).write.partitionBy("state").parquet(str(existing_path))
    files_before = sorted(existing_path.rglob("*"))
    table.adopt(str(existing_path))
    table.replace(table.read().filter("value = 1"))
    assert_same_rows(table.read().select("state", "value"), [("01", 1)])
    assert sorted(existing_path.rglob("*")) == files_before
    assert table.unused_folders() == []
    with pytest.raises(FileExistsError):
        table.adopt(str(existing_path))


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    table = Table(session, str(tmp_path), ["state"])
    table.replace(
        session.range(60_000).selectExpr(
            "IF(id % 3 = 0, 'hot', string(id % 20)) AS state", "id"
        )
    )
    assert sum("/state=hot/" in path for path in table.read().inputFiles()) > 1


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, table, rows):
    table.replace(rows(("A", 1)))
    with scoped_conf(spark, "spark.sql.parquet.compression.codec", "snappy"):
        table.append(rows(("B", 2)))
    assert [Path(file).suffixes[-2] for file in sorted(table.read().inputFiles())] == [
        ".zstd",
        ".snappy",
    ]
