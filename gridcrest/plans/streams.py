"""Queries that populate the live tables by replaying the input through the streaming jobs in arrival order.

Stream checkpoints are stored in the warehouse, so rerunning a query on the same warehouse processes only new data.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridcrest.functions.calendar import last_complete_summer
from gridcrest.operators import rules
from gridcrest.operators.load import READING_KEY
from gridcrest.plans.dataset import DEFAULT_OPTIONS, Dataset, Options
from gridcrest.session import materialize
from gridcrest.sources.landing import restore_files
from gridcrest.streaming import load, pages, weather
from gridcrest.streaming.runner import split_by_arrival_time, replay

_LANDED_COLUMNS = (*READING_KEY, "run_id", "value_text", "loaded_at_utc")


def _folder(data: Dataset, stream_name: str) -> str:
    return f"{data.warehouse.root}/streams/{stream_name}"


def stream_load_pages(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Ingest each page exactly once as files land, and mark a series ready when all of its data has arrived."""
    data = Dataset(spark, data_dir, options)
    landing_dir = _folder(data, "landing")
    checkpoint_dir = _folder(data, "pages")
    for batch_df in split_by_arrival_time(data.table("load_files"), "landed_at_utc"):
        restore_files(batch_df, landing_dir)
        pages.start_readiness_stream(
            spark, landing_dir, checkpoint_dir, data.warehouse.live
        ).awaitTermination()
    return data.warehouse.live.readiness.read()


def stream_current_readings(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Upsert each hour's latest reading, valid or invalid, as new versions arrive."""
    data = Dataset(spark, data_dir, options)
    job = partial(
        load.keep_readings, live=data.warehouse.live, runs=data.table("load_runs")
    )
    replay(
        data.landed.select(*_LANDED_COLUMNS),
        "loaded_at_utc",
        job,
        _folder(data, "readings"),
    )
    return data.warehouse.live.readings.read().select(
        *READING_KEY, "run_id", "value_mw", "reason"
    )


def stream_daily_peaks(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Incrementally update daily demand and forecast peaks as readings and revisions arrive."""
    data = Dataset(spark, data_dir, options)
    job = partial(
        load.keep_daily_peaks, live=data.warehouse.live, runs=data.table("load_runs")
    )
    replay(
        data.landed.select(*_LANDED_COLUMNS),
        "loaded_at_utc",
        job,
        _folder(data, "daily_peaks"),
    )
    return data.warehouse.live.daily_peaks.read()


def stream_peak_alarms(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Apply the recommended alarm rule to the in-progress summer, using forecast floors from complete summers."""
    data = Dataset(spark, data_dir, options)
    job = partial(
        load.keep_alarms,
        live=data.warehouse.live,
        runs=data.table("load_runs"),
        floors=materialize(rules.compute_forecast_floors(data.labels())),
        as_of=options.as_of,
    )
    current_summer = data.for_summers().for_dates(
        first=date(last_complete_summer(options.as_of) + 1, 1, 1)
    )
    replay(
        current_summer.landed.select(*_LANDED_COLUMNS),
        "loaded_at_utc",
        job,
        _folder(data, "alarms"),
    )
    return data.warehouse.live.alarms.read()


def stream_weather_composite(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Incrementally update each area's hourly temperature, handling late and out-of-order station readings."""
    data = Dataset(spark, data_dir, options)
    job = partial(
        weather.keep_composite,
        live=data.warehouse.live,
        stations=data.table("weather_stations"),
    )
    replay(data.observations, "received_at_utc", job, _folder(data, "weather"))
    return data.warehouse.live.composite.read()
