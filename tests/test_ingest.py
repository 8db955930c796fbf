"""Tests for the loaders and full build: reports, and table state after reruns, rejections and interruptions."""

from collections import Counter
from datetime import date
from statistics import mean

import pytest

from gridcrest.jobs import staging
from gridcrest.sources import warehouse as tables
from gridcrest.sources.warehouse import Warehouse
from tests.brute_force import landing as plain
from tests.builders import (
    LOADED_AT,
    make_input_df,
    make_load_run,
    raw_row,
    make_run_row,
    write_files,
    write_tables,
)
from tests.support import (
    at,
    stop_before_writing,
    collect_tuples,
)

NOON = "2023-07-01T12"
ONE = "2023-07-01T13"
TWO = "2023-07-01T14"
SNAPSHOT_COMPOSITE = tables.COMPOSITES[tables.SNAPSHOT]


@pytest.fixture(scope="module")
def load_files(table):
    return {row["file_path"]: row["file_text"] for row in table("load_files")}


@pytest.fixture(scope="module")
def after_newest_runs(table, load_files, tmp_path_factory):
    """Load the sample's latest runs and return the outcomes, resulting raw rows and a directory of the tables."""
    run_folders = plain.get_latest_runs(load_files).items()
    outcomes, raw_rows, runs = plain.load(
        load_files, run_folders, table("load_landed"), table("load_runs")
    )
    weather_files = {
        row["file_path"]: row["file_text"] for row in table("weather_files")
    }
    stations = table("weather_stations")
    data_dir = write_tables(
        tmp_path_factory.mktemp("loaded"),
        load_landed=raw_rows,
        load_runs=runs,
        weather_obs=plain.loaded_observations(weather_files, stations),
        weather_stations=stations,
        respondents=table("respondents"),
    )
    return outcomes, raw_rows, data_dir


def count_distinct_rows(raw_rows):
    return Counter(
        key[0]
        for key in {
            (row["run_id"], row["series_type"], row["period_text"]) for row in raw_rows
        }
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse whose history contains run r1 and orphaned rows from an interrupted load of run r3."""
    history_dir = write_tables(
        tmp_path / "history",
        load_landed=[
            raw_row("r1", NOON, "50000"),
            raw_row("r1", ONE, "51000"),
            *[raw_row("r3", TWO, "99000")] * 2,
        ],
        load_runs=[make_run_row("r1")],
    )
    return Warehouse(spark, str(tmp_path / "warehouse"), history_dir)


@pytest.fixture
def load_landing(tmp_path):
    files = make_load_run("r1", {NOON: "77777"}) | make_load_run(
        "r2", {NOON: "52000", ONE: None}
    )
    files |= make_load_run("r3", {NOON: "53000"}) | make_load_run(
        "r4", {NOON: "54000"}, status="failed"
    )
    return write_files(tmp_path / "load", files)


def demand(warehouse):
    return collect_tuples(
        warehouse.read(tables.LOAD_READINGS), "ts_utc", "value_mw", "source_run_id"
    )


def get_raw_file_mtimes(tmp_path):
    return {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "warehouse/raw").rglob("*.parquet")
    }


def test_patch_demand_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    raw_rows = [
        raw_row("r1", NOON, "50000"),
        raw_row("r1", ONE, "900000"),
        raw_row("r1", TWO, None),
    ]
    history_dir = write_tables(
        tmp_path / "history", load_landed=raw_rows, load_runs=[make_run_row("r1")]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), history_dir)
    bulk_rows = [
        (NOON, 60000.0, "2024-01-01"),
        (ONE, 61000.0, "2024-01-01"),
        (TWO, 62000.0, "2024-01-01"),
        (TWO, 0.0, "2024-07-01"),
    ]
    bulk_df = make_input_df(
        spark,
        "bulk_demand",
        [("R1", at(hour), mw, "h2.csv", at(day)) for hour, mw, day in bulk_rows],
    )
    staging.rebuild_load_staging(warehouse)

    with stop_before_writing(tables.LOAD_QUARANTINE):
        staging.patch_demand(warehouse, bulk_df, LOADED_AT)
    assert demand(warehouse) == [(at(NOON), 50000, "r1")] and not warehouse.has(
        tables.LOAD_PATCHES
    )
    for patched_at in (LOADED_AT, None):
        staging.patch_demand(warehouse, bulk_df, patched_at)
        assert collect_tuples(warehouse.read(tables.LOAD_HOURLY), "demand_mw") == [
            (50000,),
            (61000,),
        ]
        assert collect_tuples(
            warehouse.read(tables.LOAD_READINGS),
            "value_mw",
            *staging.UNPATCHED_DEFAULTS
        ) == [
            (50000, "api", None, None),
            (61000, "bulk_adjusted", "implausible_magnitude", LOADED_AT),
        ]
        assert collect_tuples(
            warehouse.read(tables.LOAD_QUARANTINE), "period_text", "reason"
        ) == [(TWO, "missing_value")]
