"""Streaming jobs that derive current readings, daily peaks and live alarms from raw load rows.

Each of the three streams includes the previous one, so run only one per warehouse. The run catalog is a static
lookup: rows from runs that it does not list as complete are skipped.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridcrest.frames import union_by_name
from gridcrest.functions import calendar
from gridcrest.operators import features, load, marts, rules
from gridcrest.session import materialize, measured
from gridcrest.sources.warehouse import LiveTables
from gridcrest.streaming.runner import start


def keep_readings(
    landed: DataFrame,
    checkpoint: str,
    live: LiveTables,
    runs: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each period's latest version, valid or not, into ``live.readings``."""
    return _start_merge_stream(
        landed, runs, partial(_merge_readings, live), checkpoint, every
    )


def keep_daily_peaks(
    landed: DataFrame,
    checkpoint: str,
    live: LiveTables,
    runs: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps ``live.daily_peaks`` equal to a full rebuild from all rows received so far."""
    return _start_merge_stream(
        landed, runs, partial(_merge_daily_peaks, live), checkpoint, every
    )


def keep_alarms(
    landed: DataFrame,
    checkpoint: str,
    live: LiveTables,
    runs: DataFrame,
    floors: DataFrame,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``live.alarms`` with the rule's daily decisions for summers incomplete on ``as_of``."""
    return _start_merge_stream(
        landed, runs, partial(_merge_alarms, live, floors, as_of), checkpoint, every
    )


def _start_merge_stream(
    landed: DataFrame,
    runs: DataFrame,
    merge_fn: Callable[[DataFrame], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that packs each micro-batch's reading versions by day and passes them to ``merge_fn``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        packed_days = materialize(
            load.pack_days(
                load.validate_readings(load.drop_lineage(batch_df)).drop("value_text")
            )
        )
        merge_fn(load.join_complete_runs(packed_days, runs))

    return start(landed, process_batch, checkpoint, every)


def _merge_readings(live: LiveTables, arrivals: DataFrame) -> None:
    """Upsert the incoming versions that supersede the stored ones."""
    with measured(arrivals.select(*load.READING_KEY).distinct()) as day_keys:
        candidates = union_by_name(
            live.readings.read_days(day_keys).selectExpr("*", "false AS is_new"),
            arrivals.selectExpr("*", "true AS is_new"),
        )
        live.readings.upsert(
            materialize(
                load.deduplicate_hours(candidates, f"{load.LATEST_FIRST_ORDER}, is_new")
            )
        )


def _get_affected_days(arrivals: DataFrame) -> DataFrame:
    return (
        load.unpack_with_local_date(arrivals)
        .select("respondent", "date_local")
        .distinct()
    )


def _merge_daily_peaks(live: LiveTables, arrivals: DataFrame) -> None:
    """Recompute the affected days from their current readings, so a revision can also lower a peak or delete a day."""
    _merge_readings(live, arrivals)
    with measured(_get_affected_days(arrivals)) as affected_days:
        current_readings = load.unpack_days(
            live.readings.read_days(load.get_source_day_keys(affected_days))
        )
        peaks = marts.daily_peaks(current_readings.filter("reason IS NULL"))
        live.daily_peaks.merge(
            affected_days, peaks.join(affected_days, affected_days.columns, "left_semi")
        )


def _merge_alarms(
    live: LiveTables, floors: DataFrame, as_of: date, arrivals: DataFrame
) -> None:
    """Re-evaluate each affected incomplete summer in full, since a revised peak shifts all later cutoffs."""
    _merge_daily_peaks(live, arrivals)
    summers = (
        _get_affected_days(arrivals)
        .filter(calendar.in_summer("date_local"))
        .selectExpr("respondent", "year(date_local) AS summer_year")
    )
    incomplete_summers = summers.filter(
        f"summer_year > {calendar.last_complete_summer(as_of)}"
    ).distinct()
    dates_expr = f"sequence({calendar.summer_start('summer_year')}, {calendar.summer_end('summer_year')})"
    with measured(
        incomplete_summers.selectExpr(
            "respondent", f"explode({dates_expr}) AS date_local"
        )
    ) as day_keys:
        features_df = features.with_features(
            live.daily_peaks.read(day_keys).selectExpr(
                "*", "year(date_local) AS summer_year"
            )
        )
        live.alarms.merge(
            day_keys, rules.apply_rule(features_df.join(floors, "respondent", "left"))
        )
