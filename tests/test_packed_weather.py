"""Tests that deduplicating station readings packed by day gives the same results as deduplicating per hour."""

import random

import pytest

from gridcrest.plans.catalog import QUERIES
from tests.builders import make_observation, make_station, write_tables
from tests.support import (
    assert_same_rows,
    get_max_shuffle_rows,
    collect_dicts,
    run_sql,
    settings,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write synthetic readings around the hour and at half past, with gaps, conflicting duplicates and bad values."""
    rng = random.Random(2)
    minutes = ("06:00", "30:00", "54:00")
    days = "1969-12-31", "2023-07-01", "2023-07-02"
    timestamps = [
        f"{day}T{hour:02}:{minute}"
        for day in days
        for hour in range(24)
        for minute in minutes
    ]
    raw_values = [
        *(str(tenths / 10) for tenths in range(-50, 300, 7)),
        "-9999",
        "n/a",
        "77",
        None,
    ]
    readings = [
        make_observation(code, ts, rng.choice(raw_values))
        for code in ("S1", "S2")
        for ts in rng.choices(timestamps, k=300)
    ]
    stations = [make_station("S1", 0.7), make_station("S2", 0.3)]
    return write_tables(
        tmp_path_factory.mktemp("weather"),
        weather_obs=readings,
        weather_stations=stations,
    )


@pytest.mark.parametrize("name", ["station_hours", "stage_weather_composite"])
def test_hourly_deduplication_prefers_nearest_then_earliest_then_lowest_reading(
    spark, data_dir, name
):
    assert_same_rows(
        collect_dicts(QUERIES[name](spark, data_dir)), run_sql(data_dir, name)
    )


def test_shuffles_packed_days_when_station_table_is_not_broadcast(spark, data_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_max_shuffle_rows(QUERIES["station_hours"](spark, data_dir)) <= 30
