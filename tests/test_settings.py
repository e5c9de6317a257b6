"""Tests for settings validation and scratch file locations."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest

from snaplake import RecordSchema, Settings
from snaplake.operators.snapshots import filter_by_run
from snaplake.session import create_local_df
from snaplake.sources.scratch import materialize, get_shared_folder


def test_settings_json_supports_custom_schema():
    schema = {"fields": {"sku": "BIGINT", "shop": "VARCHAR"}, "keys": ["sku"]}
    settings = Settings.from_json(
        json.dumps({"schema": schema, "partition_by": ["shop"], "marts": {}})
    )
    assert settings.stored_type.names == [
        "sku",
        "shop",
        "created_at",
        "updated_at",
        "deleted_at",
    ]


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({"partition_by": ["region"]}, "region"),
        ({"per_page": 0}, "positive"),
        ({"allowed_additions": {"a": "X"}}, "X"),
        ({"allowed_additions": {"page": "BIGINT"}}, "columns of its own"),
        ({"never_null": ["id"]}, "never_null"),
        ({"max_delete_share": 10}, "between 0 and 1"),
    ],
)
def test_invalid_settings_are_rejected(values, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings(**values)


@pytest.mark.parametrize(
    ("names", "keys"),
    [
        (["a", "b"], ()),
        (["a", "b"], ("c",)),
        (["a", "b.c"], ("a",)),
        (["a", "created_at"], ("a",)),
    ],
)
def test_invalid_schemas_are_rejected(names, keys):
    with pytest.raises(ValueError):
        RecordSchema(dict.fromkeys(names, "VARCHAR"), keys)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_filter_by_run_prunes_other_partitions(spark):
    # The target timestamp has fractional seconds and falls in a DST gap in the session time zone.
    target_run_at = datetime(2024, 3, 10, 2, 30, 0, 120)
    other_run_at = datetime(2024, 3, 11)
    partitioned_df = materialize(
        create_local_df(
            spark,
            [(target_run_at, 1), (other_run_at, 2)],
            "run_at timestamp_ntz, value int",
        ),
        ["run_at"],
    )
    for path in partitioned_df.inputFiles():
        if "2024-03-11" in path:
            # Deliberately corrupt the file so that any read of it fails.
            Path(unquote(urlparse(path).path)).write_bytes(b"not parquet at all")
    assert filter_by_run(partitioned_df, target_run_at).collect() == [
        (target_run_at, 1)
    ]


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
