"""Parse irregular station readings and aggregate them to one population-weighted temperature per area and hour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridcrest.frames import (
    group_and_aggregate,
    with_columns_no_pushdown,
    lookup_join,
    pack_hours,
    repartition_for_compute,
    unpack_hours,
)
from gridcrest.functions.calendar import local_date, nearest_hour
from gridcrest.functions.literals import literal, literals
from gridcrest.functions.parsing import parse_number, parse_second
from gridcrest.skew import Summarizer

# Sentinel values that the archive uses for missing measurements.
MISSING_MARKERS = ("", "-9999", "-9999.0")

# The inclusive range of plausible air temperatures, in degrees Celsius.
VALID_RANGE_CELSIUS = (-40, 50)

STATION_HOUR_KEY = ("station", "ts_utc")
NEAREST_FIRST_ORDER = "abs(observed_at_utc - ts_utc), observed_at_utc, temp_c"


def is_present(column: str) -> str:
    """Build a SQL predicate that checks a value is neither null nor a missing marker. It need not be numeric."""
    return f"coalesce(trim({column}) NOT IN ({literals(MISSING_MARKERS)}), false)"


def join_stations(
    observations: DataFrame,
    stations: DataFrame,
    hot_source_summarizer: Summarizer | None = None,
) -> DataFrame:
    """Enrich observations with ``station``, ``area`` and ``weight``, dropping rows from unknown sources.

    If the observations already have an ``area`` column, it is included in the join key.
    """
    join_keys = (
        ["source_id", "area"] if "area" in observations.columns else ["source_id"]
    )
    station_lookup = stations.select("source_id", "station", "area", "weight")
    return lookup_join(
        observations, station_lookup, join_keys, summary=hot_source_summarizer
    )


def classify(
    observations: DataFrame, valid_range: tuple[float, float] = VALID_RANGE_CELSIUS
) -> DataFrame:
    """Add ``ts_utc``, ``temp_c`` and the first applicable rejection ``reason``. Missing temperatures are valid."""
    has_temperature = is_present("temperature_text")
    parsed = with_columns_no_pushdown(
        observations,
        ts_utc=parse_second("date_text"),
        temp_c=f"IF({has_temperature}, {parse_number('temperature_text')}, NULL)",
    )
    return parsed.selectExpr(
        "*",
        f"""CASE WHEN ts_utc IS NULL THEN 'invalid_timestamp'
                 WHEN temp_c IS NULL AND {has_temperature} THEN 'unparseable_temp'
                 WHEN temp_c < {literal(valid_range[0])} OR temp_c > {literal(valid_range[1])} THEN 'implausible_temp'
            END AS reason""",
    )


def valid_readings(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid readings with their exact timestamps, including those with a missing temperature."""
    return classified.filter("reason IS NULL").selectExpr(
        "area", "station", "weight", "ts_utc", "temp_c", *extra_cols
    )


def quarantined_readings(classified: DataFrame) -> DataFrame:
    """Return the rejected readings with their raw text, without deduplicating."""
    return classified.filter("reason IS NOT NULL").selectExpr(
        "station",
        "source_id",
        "date_text",
        "temperature_text",
        "ts_utc",
        "temp_c",
        "reason",
    )


def assign_nearest_hour(readings: DataFrame) -> DataFrame:
    """Drop null temperatures and round ``ts_utc`` to the nearest hour; ``observed_at_utc`` keeps the exact time."""
    return readings.filter("temp_c IS NOT NULL").selectExpr(
        "area",
        "station",
        "weight",
        f"{nearest_hour('ts_utc')} AS ts_utc",
        "ts_utc AS observed_at_utc",
        "temp_c",
    )


def _pack_hour_candidates(readings: DataFrame, *keys: str) -> DataFrame:
    """Assign non-null temperatures to their nearest hour, and pack them by day and offset (``delay``) from that hour."""
    rounded = readings.filter("temp_c IS NOT NULL").selectExpr(
        "*", f"{nearest_hour('ts_utc')} AS nearest"
    )
    return pack_hours(
        rounded.selectExpr(
            *keys, "nearest AS ts_utc", "ts_utc - nearest AS delay", "temp_c"
        ),
        "temp_c",
    )


def station_days(
    observations: DataFrame,
    stations: DataFrame,
    hot_source_summarizer: Summarizer | None = None,
) -> DataFrame:
    """Pack the valid temperatures of known stations into daily rows for ``station_hours``.

    Packing precedes the join, so a stations table too large to broadcast shuffles daily rows rather than readings.
    """
    keys = [key for key in ("source_id", "area") if key in observations.columns]
    packed_days = _pack_hour_candidates(
        classify(observations).filter("reason IS NULL"), *keys
    )
    return join_stations(packed_days, stations, hot_source_summarizer)


def station_hours(readings: DataFrame) -> DataFrame:
    """Deduplicate to one temperature per station and hour, preferring the nearest, then earliest, then lowest reading.

    Accepts the output of ``valid_readings`` or ``station_days``. The result is partitioned by area and ``day_utc``,
    so ``composite`` needs no further shuffle.
    """
    packed_days = (
        readings
        if "hours" in readings.columns
        else _pack_hour_candidates(readings, "area", "station", "weight")
    )
    preceding_window = """PARTITION BY area, ts_utc, station ORDER BY abs(delay), delay
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    new_hours_mask = expr(
        f"hours & ~coalesce(bit_or(hours) OVER ({preceding_window}), 0)"
    )
    deduplicated = (
        repartition_for_compute(packed_days, "area", "ts_utc")
        .withColumn("hours", new_hours_mask)
        .filter("hours != 0")
    )
    return unpack_hours(
        deduplicated.selectExpr("*", "ts_utc AS day_utc"), "temp_c"
    ).selectExpr(
        "area",
        "station",
        "weight",
        "ts_utc",
        "ts_utc + delay AS observed_at_utc",
        "temp_c",
        "day_utc",
    )


def composite(hourly_readings: DataFrame) -> DataFrame:
    """Compute each area's hourly weighted mean over reporting stations only, so that missing stations add no bias."""
    return group_and_aggregate(
        hourly_readings,
        [
            key
            for key in ("area", "day_utc", "ts_utc")
            if key in hourly_readings.columns
        ],
        "try_divide(sum(weight * temp_c), sum(weight)) AS temp_composite_c",
        "count(*) AS n_stations",
    ).drop("day_utc")


def build_audit_summary(classified: DataFrame) -> DataFrame:
    """Summarise each area's valid and rejected rows, and the valid rows' stations, time range and duplicate timestamps."""
    timestamp_counts = group_and_aggregate(
        classified,
        ["area", "station", "IF(reason IS NULL, ts_utc, NULL) AS valid_at"],
        "count_if(reason IS NULL) AS n_valid",
        "count(reason) AS n_rejected",
    )
    return group_and_aggregate(
        timestamp_counts,
        ["area"],
        "sum(n_valid) AS observation_rows",
        "sum(n_rejected) AS quarantine_rows",
        "count(DISTINCT IF(n_valid > 0, station, NULL)) AS station_count",
        "min(valid_at) AS first_ts_utc",
        "max(valid_at) AS last_ts_utc",
        "count_if(n_valid > 1) AS repeated_readings",
    )


def compare_sources(
    composites: DataFrame, first_source: str, second_source: str
) -> DataFrame:
    """Compare two sources per area and local date: hour counts, maxima, and first minus second over shared hours.

    A single shuffle by area and date serves both the hourly pivot and the daily aggregation.
    """
    non_null = composites.filter("temp_composite_c IS NOT NULL").selectExpr(
        "*", f"{local_date('ts_utc')} AS date_local"
    )
    pivoted = group_and_aggregate(
        non_null.repartition("area", "date_local"),
        ["area", "date_local", "ts_utc"],
        *(
            f"max(IF(source = {literal(source)}, temp_composite_c, NULL)) AS {source}_c"
            for source in (first_source, second_source)
        ),
    )
    return group_and_aggregate(
        pivoted.selectExpr("*", f"{first_source}_c - {second_source}_c AS gap"),
        ["area", "date_local"],
        *(
            f"count({source}_c) AS {source}_hours"
            for source in (first_source, second_source)
        ),
        "count(gap) AS shared_hours",
        *(
            f"max({source}_c) AS {source}_max_c"
            for source in (first_source, second_source)
        ),
        "avg(gap) AS bias_c",
        "sqrt(avg(gap * gap)) AS rmse_c",
        "max(abs(gap)) AS max_gap_c",
    )
