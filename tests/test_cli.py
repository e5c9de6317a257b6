"""End-to-end CLI tests, from downloaded page files to gold tables."""

import json
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pytest

from snaplake import cli
from snaplake.cli import main
from snaplake.plans import discover_queries
from tests.builders import (
    make_page_body,
    day,
    land_run,
    listing,
    live,
    make_records_df,
    make_responses_df,
    make_feed_responses,
    make_stored_df,
    tombstone,
    uuid,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def run(lake):
    return lambda command, *args: main([command, "--lake", lake.root, *map(str, args)])


def write_page_files(output_dir, total, *bodies):
    output_dir.mkdir()
    (output_dir / "breweries_metadata.json").write_text(
        json.dumps({"total": str(total)})
    )
    for page, body in enumerate(bodies, 1):
        (output_dir / f"breweries_page_{page}.json").write_text(body)
    return output_dir


def test_each_stage_runs_standalone_from_upstream_output(run, lake, tmp_path, capsys):
    pages_dir = write_page_files(
        tmp_path / "files",
        201,
        json.dumps([listing(1)], indent=2),
        make_page_body(listing(2, state="South")),
    )
    assert (
        run("bronze", "--page-files", pages_dir, "--run-at", "2024-03-02T01:00+01:00")
        == 0
    )
    assert lake.published_run() == day(1)
    assert (run("silver"), run("gold")) == (0, 0)
    assert "stored_rows=2" in capsys.readouterr().out
    assert_same_rows(lake.gold("location").read(), [("North", 1), ("South", 1)])


def test_headers_can_be_added_and_overridden(run, monkeypatch):
    monkeypatch.setattr(cli, "HttpSource", mock_source := Mock())
    monkeypatch.setattr(cli.bronze, "ingest", Mock())
    run(
        "bronze",
        "--pages-url",
        "https://directory.example",
        "--header",
        "from: team",
        "--header",
        "X-Note: a:b",
    )
    assert mock_source.call_args.args[1].policy.headers == {
        "From": "team",
        "Accept": "application/json",
        "X-Note": "a:b",
    }


def test_files_and_publish_print_paths_for_external_readers(spark, run, lake, capsys):
    for state in ("Old", "New"):
        lake.silver.replace(make_stored_df(spark, live(1, state=state)))
    assert (run("files"), run("publish")) == (0, 0)
    silver_path, published_path, location_path, _ = capsys.readouterr().out.split()
    for path in (
        f"{silver_path}/*/*.parquet",
        f"{published_path}/*.parquet",
        location_path,
    ):
        assert duckdb.sql(f"SELECT state FROM '{path}'").fetchall() == [("New",)]


def test_incomplete_download_fails_but_can_be_salvaged(run, lake, tmp_path):
    pages_dir = write_page_files(tmp_path / "files", 201, make_page_body(listing(1)))
    assert (
        run(
            "refresh",
            "--page-files",
            pages_dir,
            "--run-at",
            day(1),
            "--stage-retries",
            0,
        )
        == 1
    )
    assert not lake.silver.exists()
    assert run("salvage", day(1)) == 0
    assert lake.silver.read().first().id == uuid(1)


def test_settings_file_controls_allowed_schema_additions(spark, run, lake, tmp_path):
    log_path = tmp_path / "responses"
    settings_path = tmp_path / "settings.json"
    make_responses_df(
        spark, make_feed_responses(make_page_body(listing(1, rating=4)))
    ).write.parquet(str(log_path))
    settings_path.write_text(
        json.dumps(
            {"allowed_additions": {"rating": "DOUBLE"}, "marts": {"rating": ["rating"]}}
        )
    )
    refresh_args = (
        "refresh",
        "--responses",
        log_path,
        "--run-at",
        day(1),
        "--stage-retries",
        0,
    )
    assert (
        run(*refresh_args),
        run("silver"),
        run(*refresh_args, "--settings", settings_path),
    ) == (1, 1, 0)
    assert_same_rows(lake.gold("rating").read(), [(4.0, 1)])


def test_maintenance_commands_work_on_adopted_table(spark, run, lake, tmp_path, capsys):
    inputs = {
        "existing": make_stored_df(
            spark,
            live(1, name=" Hop "),
            live(1, name=" Hop "),
            live(2),
            tombstone(3),
            live(None),
        ),
        "keys": make_stored_df(spark, live(2)).select("id"),
        "records": make_records_df(spark, [listing(1), listing(4)]),
    }
    for name, df in inputs.items():
        df.write.parquet(str(tmp_path / name))
    commands = [
        ("adopt", tmp_path / "existing"),
        ("audit",),
        ("repair",),
        ("clean",),
        ("purge", tmp_path / "keys"),
        ("expire", day(1)),
        ("backfill", tmp_path / "records"),
        ("export", tmp_path / "export"),
        ("unused",),
    ]
    assert {run(*command) for command in commands} == {0}
    assert_same_rows(
        lake.silver.read().select("id", "updated_at"),
        [(uuid(1), day(0)), (uuid(4), day(1))],
    )
    assert (
        json.loads(Path(tmp_path, "export", "metadata.json").read_text())["total"] == 2
    )
    assert capsys.readouterr().out.count("/write=") == 4


def test_bad_run_can_be_previewed_and_rolled_back(spark, run, lake, tmp_path, capsys):
    lake.silver.replace(make_stored_df(spark, live(1)))
    land_run(lake, day(1), make_page_body(listing(2, state="South")))
    assert (
        run("preview", "--output", tmp_path / "changes"),
        run("silver"),
        run("status"),
    ) == (0, 0, 0)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "changes")).select("change_type"),
        [("new",), ("deleted",)],
    )
    assert "gold table location: out of date" in capsys.readouterr().out
    assert (run("undo"), run("status")) == (0, 0)
    assert "gold table location: current" in capsys.readouterr().out
    assert_same_rows(lake.gold("location").read(), [("North", 1)])


def test_compacted_runs_extend_history(spark, run, lake, tmp_path):
    for day_number, name in ((1, "Old"), (3, "New")):
        land_run(
            lake, day(day_number), make_page_body(listing(1), listing(1, name=name))
        )
        assert (run("compact"), run("history")) == (0, 0)
    assert run("as-of", day(2), tmp_path / "then") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "then")), [listing(1, name="Old").values()]
    )


@pytest.mark.parametrize("partition_by", [["state"], ["country", "state", "city"]])
def test_duckdb_import_is_lossless(spark, run, lake, tmp_path, partition_by):
    states = [None, "", "01", "São Paulo", "a/b=c+d%20"]
    expected_df = make_stored_df(
        spark,
        live(None),
        *(tombstone(i, state=state) for i, state in enumerate(states)),
    )
    uuid_relation = duckdb.from_arrow(expected_df.toArrow()).select(
        "* REPLACE (id::UUID AS id)"
    )
    uuid_relation.to_parquet(str(tmp_path / "theirs"), partition_by=partition_by)
    (tmp_path / "settings.json").write_text(json.dumps({"partition_by": partition_by}))
    assert (
        run(
            "import-duckdb",
            tmp_path / "theirs",
            "--settings",
            tmp_path / "settings.json",
        )
        == 0
    )
    assert_same_rows(lake.silver.read(), expected_df)
    with pytest.raises(FileExistsError):
        run("import-duckdb", tmp_path / "theirs")


def test_named_queries_are_listed_and_run(spark, small_tables, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(discover_queries())
    assert (
        main(
            [
                "query",
                "ordered_key_slice",
                small_tables,
                "--output",
                str(tmp_path / "slice"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "slice")).count() == 3
