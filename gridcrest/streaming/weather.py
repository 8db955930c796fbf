"""Streaming job that derives each area's hourly temperature from late and out-of-order station readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridcrest.frames import first_per_key, union_by_name
from gridcrest.operators import weather
from gridcrest.session import materialize, measured
from gridcrest.sources.warehouse import LiveTables
from gridcrest.streaming.runner import start


def merge_observations(
    live: LiveTables, observations: DataFrame, stations: DataFrame, batch_no: int
) -> None:
    """Quarantine invalid readings, upsert the nearest reading per station-hour, and recompute the affected composites."""
    classified = weather.classify(weather.join_stations(observations, stations))
    live.weather_quarantine.append_once(
        weather.quarantined_readings(classified), batch_no
    )

    new_readings = weather.assign_nearest_hour(weather.valid_readings(classified))
    with measured(new_readings.select("area", "ts_utc").distinct()) as affected_hours:
        existing = live.station_hours.read(affected_hours)
        candidates = union_by_name(
            existing.selectExpr("*", "false AS is_new"),
            new_readings.selectExpr("*", "true AS is_new"),
        )
        nearest = materialize(
            first_per_key(
                candidates,
                weather.STATION_HOUR_KEY,
                f"{weather.NEAREST_FIRST_ORDER}, is_new",
            )
        )
        live.station_hours.upsert(nearest.filter("is_new"))
        live.composite.merge(affected_hours, weather.composite(nearest))


def keep_composite(
    observations: DataFrame,
    checkpoint: str,
    live: LiveTables,
    stations: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps ``live.composite`` equal to a full rebuild from all readings received so far."""
    return start(
        observations,
        lambda batch_df, batch_no: merge_observations(
            live, batch_df, stations, batch_no
        ),
        checkpoint,
        every,
    )
