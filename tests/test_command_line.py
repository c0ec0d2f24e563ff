"""Tests for the CLI subcommands, using JSON and Parquet files on disk."""

import pytest

from railhouse import cli
from railhouse.analyses import ANALYSES, RESPONSE_ANALYSES
from railhouse.queries import find_queries
from railhouse.sources.feed import Feed
from railhouse.sources.response_files import write_response_bundles
from tests.compare import collect_tuples
from tests.faults import crash_before
from tests.feeds import (
    bronze,
    write_landing_file,
    row,
    make_bronze_row,
    write_responses,
)


@pytest.fixture
def command(spark, tmp_path):
    def run(command_line: str, *extra_args: str) -> int:
        return cli.run(
            spark,
            cli.parse_args(
                [*command_line.replace("~", str(tmp_path)).split(), *extra_args]
            ),
        )

    return run


@pytest.fixture
def stored(spark, tmp_path):
    return lambda folder: spark.read.parquet(str(tmp_path / folder))


def test_end_to_end_from_json_files_to_report(spark, tmp_path, command, stored):
    write_responses(tmp_path / "archive", "2024-12-31", "2025-01-02")
    write_responses(tmp_path / "fetched", "2025-01-07", "2025-01-14")
    (tmp_path / "register.json").write_text(
        '[{"stationName": "Bay", "stationShortCode": "BBB"}]'
    )
    star_args = "--warehouse ~/wh --stations ~/lookup/station_names.csv"
    for command_line in (
        "init --warehouse ~/wh",
        "export-stations --source ~/register.json --target ~/lookup",
        "calendar --warehouse ~/wh --as-of 2025-01-03 --start 2024-12-01",
        "land-archive --source ~/archive --landing ~/landing",
        "bronze --landing ~/landing --warehouse ~/wh",
        "silver --warehouse ~/wh",
        f"star {star_args}",
        "catalog --warehouse ~/wh --database rail",
        "land-week --source ~/fetched --landing ~/landing --as-of 2025-01-15",
        f"arrivals --landing ~/landing {star_args} --as-of 2025-01-15",
        "check-star --warehouse ~/wh",
        f"gold {star_args}",
        "catalog --warehouse ~/wh --database rail",
        "report --warehouse ~/wh --output ~/page",
        f"analyze worst_stations_by_month {star_args} --output ~/worst",
    ):
        assert command(command_line) == 0
    station_panel_df = stored("page").filter("panel = 'station'")
    expected = [("AAA", None, 3, 1.0), ("BBB", "Bay", 3, 9.0)]
    assert (
        collect_tuples(
            station_panel_df, "label", "station_name", "events", "mean_delay"
        )
        == expected
    )
    assert collect_tuples(stored("worst"), "station_name", "delay_minutes") == [
        ("Bay", 9),
        ("Bay", 18),
    ]
    assert [
        spark.table(f"rail.{name}").count() for name in ("fact_trains", "gold_daily")
    ] == [6, 6]

    assert (
        command("sql --warehouse ~/wh --output ~/n", "SELECT count(*) n FROM silver")
        == 0
    )
    assert collect_tuples(stored("n")) == [(6,)]


def test_interrupted_initial_star_build_recovers_on_rerun(
    spark, tmp_path, warehouse, command
):
    (tmp_path / "names.csv").write_text("stationName,stationShortCode\n")
    warehouse.bronze.append(bronze(spark, row(1)))
    star_command = "star --warehouse ~/warehouse --stations ~/names.csv"
    assert command(f"{star_command} --complete") == 0
    assert command("silver --warehouse ~/warehouse --backfill") == 0
    assert command("init --warehouse ~/warehouse") == 0
    with crash_before("_save", "fact_trains"):
        command(star_command)
    assert command("check-star --warehouse ~/warehouse") == 1
    assert command(star_command) == command("check-star --warehouse ~/warehouse") == 0


def test_bronze_command_fails_when_newest_file_is_empty(tmp_path, command):
    write_landing_file(tmp_path / "landing", "empty.parquet", 1)
    assert command("bronze --landing ~/landing --warehouse ~/wh --newest-only") == 1


def test_weekly_run_applies_late_correction_and_quarantines_invalid_rows(
    tmp_path, command, stored
):
    batches = [row(0), make_bronze_row("2025-03-03", 0)], [
        row(0, cancelled=True),
        row(0, type="PASS"),
    ]
    (tmp_path / "names.csv").write_text("stationName,stationShortCode\n")
    for uploaded_at, rows in enumerate(batches):
        write_landing_file(
            tmp_path / "landing", f"{uploaded_at}.parquet", uploaded_at, *rows
        )
        weekly_command = "weekly --landing ~/landing --warehouse ~/wh --stations ~/names.csv --quarantine"
        assert command(weekly_command) == 0
        assert command("station-days --warehouse ~/wh") == 0
    assert collect_tuples(stored("wh/gold_station_days"), "events", "state") == [
        (1, "new"),
        (2, "changed"),
    ]
    for fact_table in ("fact_events", "fact_trains"):
        assert collect_tuples(stored(f"wh/{fact_table}"), "row_id", "cancelled") == [
            (2, False),
            (3, True),
        ]
    assert collect_tuples(stored("wh/silver_quarantine"), "row_id", "reasons") == [
        (4, ["bad_type"])
    ]


def test_streams_plain_landing_files_into_live_events_table(tmp_path, command, stored):
    write_landing_file(
        tmp_path / "landing", "b.parquet", 1, row(0), row(0, trainNumber=2)
    )
    write_landing_file(tmp_path / "landing", "a.parquet", 2, row(0, cancelled=True))
    assert command("stream bronze --source ~/landing --warehouse ~/wh") == 0
    assert command("stream events --source ~/wh/streamed_bronze --warehouse ~/wh") == 0
    assert collect_tuples(stored("wh/streamed_bronze_log"), "new_rows") == [(1,), (2,)]
    assert collect_tuples(stored("wh/fact_live_events"), "row_id", "cancelled") == [
        (2, False),
        (3, True),
    ]


def test_validate_command_quarantines_malformed_response_with_filename(
    tmp_path, command, stored
):
    write_responses(tmp_path / "json", "2025-01-01")
    # Simulate an HTML error page saved as a response.
    (tmp_path / "json" / "2025-01-02.json").write_text("<html>busy</html>")
    assert command("validate --source ~/json --warehouse ~/wh --output ~/out") == 0
    assert collect_tuples(stored("out"), "status") == [("malformed",), ("ok",)]
    assert (
        stored("wh/response_quarantine").first().response_id.endswith("2025-01-02.json")
    )


@pytest.mark.parametrize("name", RESPONSE_ANALYSES)
def test_inspect_command_runs_on_saved_responses(
    spark, tmp_path, odd_feed, command, stored, name
):
    write_response_bundles(Feed(spark, odd_feed).responses(), str(tmp_path / "json"))
    assert command(f"inspect {name} --source ~/json --output ~/out") == 0
    assert stored("out").count() > 0


@pytest.mark.parametrize("model", ["delays", "late-arrival", "traffic", "stations"])
def test_learn_command_trains_on_warehouse_data(
    spark, odd_feed, warehouse, command, stored, model
):
    warehouse.bronze.append(Feed(spark, odd_feed).rows())
    assert (
        command(
            f"learn {model} --warehouse ~/warehouse --as-of 2025-03-17 --output ~/out"
        )
        == 0
    )
    assert stored("out").count() > 0


def test_query_command_runs_named_query(odd_feed, command, stored):
    assert command("query newest_events --output ~/newest --data", odd_feed) == 0
    assert stored("newest").count() == 10


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["query", "--help"])
    lines = capsys.readouterr().out.splitlines()
    assert {*ANALYSES, *RESPONSE_ANALYSES} < set(find_queries()) <= set(lines)
