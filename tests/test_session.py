"""Tests for caller-provided Spark sessions and scratch tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from snaplake import Lake
from snaplake.operators.snapshots import MAX_RUNS_SETTING, RunCalendar
from snaplake.plans.inputs import load_table
from snaplake.session import RUNTIME_CONF
from snaplake.sources.scratch import materialize, workspace
from tests.builders import listing, make_records_df

BATCH_SIZE_CONF_KEY = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.mark.parametrize(
    "use",
    [lambda *args: load_table(*args, "bronze_runs"), lambda *args: Lake(*args).silver],
)
def test_runtime_conf_defaults_apply_only_to_unset_keys(spark, small_tables, use):
    session = spark.newSession()
    for key in RUNTIME_CONF:
        session.conf.unset(key)
    session.conf.set(BATCH_SIZE_CONF_KEY, "100")
    use(session, small_tables)
    assert {key: session.conf.get(key) for key in RUNTIME_CONF} == {
        **RUNTIME_CONF,
        BATCH_SIZE_CONF_KEY: "100",
    }


def test_max_runs_is_configurable_and_raises_instead_of_truncating(spark):
    session = spark.newSession()
    records_df = make_records_df(session, *[[listing(1)]] * 3)
    session.conf.set(MAX_RUNS_SETTING, "2")
    with pytest.raises(ValueError, match=MAX_RUNS_SETTING):
        RunCalendar.of(records_df)
    session.conf.set(MAX_RUNS_SETTING, "3")
    assert len(RunCalendar.of(records_df)) == 3


def test_workspace_deletes_scratch_tables_on_exit(spark):
    with workspace(spark) as save:
        scratch_df = save(spark.range(3))
        materialized_df = materialize(scratch_df)
    assert not any(
        Path(urlparse(file).path).exists() for file in scratch_df.inputFiles()
    )
    assert materialized_df.count() == 3
