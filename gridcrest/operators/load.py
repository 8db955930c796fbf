"""Hourly load: validate, deduplicate and align all ingested versions of a reading into one current, typed value."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridcrest.frames import (
    group_and_aggregate,
    with_columns_no_pushdown,
    first_per_key,
    fits_broadcast,
    lookup_join,
    repartition_for_compute,
    union_by_name,
    unpack_hours,
)
from gridcrest.functions import calendar
from gridcrest.functions.literals import literal, literals
from gridcrest.functions.parsing import format_hour, parse_hour, parse_number
from gridcrest.session import materialize
from gridcrest.skew import Summarizer

DEMAND = "D"
FORECAST = "DF"

# Maps each series code to its wide-table column, in the order published by the source.
SERIES_COLUMNS = {
    DEMAND: "demand_mw",
    FORECAST: "demand_forecast_mw",
    "NG": "net_generation_mw",
    "TI": "total_interchange_mw",
}

# Inclusive range of valid values per series, in MW. Other series are not range-checked.
VALID_RANGES_MW = {DEMAND: (20_000, 175_000), FORECAST: (20_000, 175_000)}

# The source timestamps a forecast this many hours before the hour it predicts.
FORECAST_SHIFT_HOURS = 1

READING_KEY = ("respondent", "series_type", "period_text")
LATEST_FIRST_ORDER = "completed_at_utc DESC NULLS LAST, run_id DESC"

# Maximum raw rows per respondent whose packed days may be shuffled to one task without deduplicating first.
MOST_UNREDUCED_ROWS = 5_000_000

# Columns of the long-format table.
VALUE_COLUMNS = ("respondent", "series_type", "ts_utc", "value_mw")
_LINEAGE_COLUMNS = (
    "respondent_name",
    "series_name",
    "value_units",
    "run_id AS source_run_id",
    "source_file",
    "loaded_at_utc",
)

ValidRanges = Mapping[str, tuple[float, float]]


def filter_series(landed: DataFrame, *series: str) -> DataFrame:
    return landed.filter(f"series_type IN ({literals(series)})")


def _get_complete_runs(
    landed: DataFrame, runs: DataFrame
) -> tuple[DataFrame, list[str]]:
    join_keys = [
        key
        for key in ("run_id", "batch_no")
        if key in landed.columns and key in runs.columns
    ]
    return (
        runs.filter("status = 'complete'").select(*join_keys, "completed_at_utc"),
        join_keys,
    )


def join_complete_runs(
    landed: DataFrame, runs: DataFrame, skew_summarizer: Summarizer | None = None
) -> DataFrame:
    """Keep rows from complete runs and add ``completed_at_utc``. Stored rows must also match their run's ``batch_no``.

    If the run catalog is too large to broadcast, the rows are shuffled, so prefer passing the smaller output of
    ``validate_and_pack_days``.
    """
    complete_runs, join_keys = _get_complete_runs(landed, runs)
    return lookup_join(landed, complete_runs, join_keys, summary=skew_summarizer).drop(
        "batch_no"
    )


def validate_readings(
    df: DataFrame, valid_ranges: ValidRanges = VALID_RANGES_MW
) -> DataFrame:
    """Add the parsed ``ts_utc``, and either a valid ``value_mw`` or the ``reason`` for the first failed check."""
    out_of_range_expr = " OR ".join(
        f"(series_type = {literal(series)} AND (number < {literal(low)} OR number > {literal(high)}))"
        for series, (low, high) in valid_ranges.items()
    )
    validated = with_columns_no_pushdown(
        df, ts_utc=parse_hour("period_text"), number=parse_number("value_text")
    ).selectExpr(
        "*",
        f"""CASE WHEN ts_utc IS NULL THEN 'invalid_period'
                 WHEN value_text IS NULL THEN 'missing_value'
                 WHEN number IS NULL THEN 'invalid_value'
                 WHEN {out_of_range_expr or 'false'} THEN 'implausible_magnitude' END AS reason""",
    )
    return validated.selectExpr(
        "* EXCEPT (number)", "IF(reason IS NULL, number, NULL) AS value_mw"
    )


def drop_lineage(versions: DataFrame) -> DataFrame:
    """Keep only the columns needed to resolve current values. Spark cannot prune the others once days are packed."""
    run_columns = [
        column
        for column in ("run_id", "batch_no", "completed_at_utc")
        if column in versions.columns
    ]
    return versions.select(*READING_KEY, "value_text", *run_columns)


def pack_days(validated: DataFrame) -> DataFrame:
    """Pack the hours of a UTC day that differ only in ``value_mw`` into one row, collapsing duplicates.

    ``period_text`` becomes the day's first hour, ``hours`` is a bitmask of the hours present, and ``values_mw`` is an
    array indexed by hour. A malformed period gets its own row. Rows are hash-aggregated map-side, so keys and lineage
    are shuffled and sorted once per day rather than once per hour.
    """
    with_hour = validated.withColumns(
        {
            "hour": expr("IF(ts_utc IS NULL, 0, int(substr(period_text, 12)))"),
            "period_text": expr(
                "IF(ts_utc IS NULL, period_text, left(period_text, 11) || '00')"
            ),
        }
    )
    return group_and_aggregate(
        with_hour,
        validated.drop("ts_utc", "value_mw").columns,
        "bit_or(shiftleft(1, hour)) AS hours",
        f"array({', '.join(f'max(value_mw) FILTER (WHERE hour = {hour})' for hour in range(24))}) AS values_mw",
    )


def deduplicate_hours(days: DataFrame, order: str = LATEST_FIRST_ORDER) -> DataFrame:
    """Deduplicate packed days so that each hour is kept only in the version that ranks first by ``order``.

    Versions with the same ``hours`` bitmask are reduced to one first. The remaining rows are repartitioned by
    respondent, so downstream pivots and windows do not need to shuffle individual readings.
    """
    return _mask_superseded_hours(
        repartition_for_compute(
            first_per_key(days, (*READING_KEY, "hours"), order), "respondent"
        ),
        order,
    )


def _mask_superseded_hours(versions: DataFrame, order: str) -> DataFrame:
    preceding_window = f"PARTITION BY {', '.join(READING_KEY)} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return versions.withColumn(
        "hours", expr(f"hours & ~coalesce(bit_or(hours) OVER ({preceding_window}), 0)")
    ).filter("hours != 0")


def explode_packed_values(days: DataFrame) -> DataFrame:
    """Explode packed days into one row per ``hour`` present, with its ``value_mw``. ``period_text`` is unchanged."""
    exploded = days.selectExpr(
        "* EXCEPT (values_mw)", "posexplode(values_mw) AS (hour, value_mw)"
    )
    return exploded.filter("getbit(hours, hour) = 1").drop("hours")


def unpack_days(days: DataFrame) -> DataFrame:
    """Unpack packed days into hourly readings with their validation results."""
    exploded = explode_packed_values(
        days.selectExpr("*", f"{parse_hour('period_text')} AS ts_utc")
    )
    period_expr = f"left(period_text, 11) || array({literals(f'{hour:02}' for hour in range(24))})[hour]"
    return exploded.withColumns(
        {
            "period_text": expr(f"IF(ts_utc IS NULL, period_text, {period_expr})"),
            "ts_utc": expr("ts_utc + CAST(hour AS INTERVAL HOUR)"),
        }
    ).drop("hour")


def validate_and_pack_days(
    df: DataFrame, valid_ranges: ValidRanges = VALID_RANGES_MW
) -> DataFrame:
    """Validate raw rows and pack them by day. Only invalid rows keep their ``value_text``."""
    return pack_days(
        validate_readings(df, valid_ranges).withColumn(
            "value_text", expr("IF(reason IS NULL, NULL, value_text)")
        )
    )


def current_days(
    versions: DataFrame, valid_ranges: ValidRanges = VALID_RANGES_MW
) -> DataFrame:
    """Return the rows of ``current_readings`` as packed days, which are much smaller to store.

    Input that already went through ``validate_and_pack_days`` is not revalidated.
    """
    return deduplicate_hours(
        versions
        if "values_mw" in versions.columns
        else validate_and_pack_days(versions, valid_ranges)
    )


def resolve_current_days(
    days: DataFrame,
    runs: DataFrame,
    row_counts: DataFrame,
    skew_summarizer: Summarizer | None = None,
) -> DataFrame:
    """Return the equivalent of ``join_complete_runs`` followed by ``current_days`` for validated, packed days.

    ``row_counts`` has the raw row count, as ``copies``, for every ``run_id`` and ``respondent`` in ``days``. When the
    run catalog is too large to broadcast, it is used to co-partition the catalog by respondent, so the days are
    shuffled once rather than three times. If a respondent has too many rows for that, the join is salted instead, and
    versions are deduplicated before repartitioning by respondent.
    """
    complete_runs, join_keys = _get_complete_runs(days, runs)
    if fits_broadcast(complete_runs) or _needs_pre_aggregation(
        row_counts := materialize(row_counts)
    ):
        return current_days(join_complete_runs(days, runs, skew_summarizer))
    respondent_runs = (
        row_counts.select("run_id", "respondent")
        .join(complete_runs, "run_id")
        .selectExpr("*", "true AS is_complete")
    )
    # Unlike a join, a window needs no extra shuffle when rows are partitioned by only one of its keys.
    run_window = f"OVER (PARTITION BY respondent, {', '.join(join_keys)})"
    enriched = repartition_for_compute(
        union_by_name(days, respondent_runs), "respondent"
    ).withColumns(
        {
            name: expr(f"max({name}) {run_window}")
            for name in ("completed_at_utc", "is_complete")
        }
    )
    versions = enriched.filter("is_complete AND hours IS NOT NULL").drop(
        "is_complete", "batch_no"
    )
    return _mask_superseded_hours(versions, LATEST_FIRST_ORDER)


def _needs_pre_aggregation(row_counts: DataFrame) -> bool:
    return (
        not group_and_aggregate(row_counts, ["respondent"], "sum(copies) AS n")
        .filter(f"n > {MOST_UNREDUCED_ROWS}")
        .isEmpty()
    )


def current_readings(
    versions: DataFrame, valid_ranges: ValidRanges = VALID_RANGES_MW
) -> DataFrame:
    """Return the latest version of each reading, with ``value_mw`` if it is valid and ``value_text`` otherwise.

    The latest version is kept even if it is invalid, so a retraction by the source supersedes the earlier value.
    """
    return unpack_days(current_days(versions, valid_ranges))


def select_valid_readings(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select valid readings in long format at their published timestamps, with lineage columns if present."""
    lineage_columns = _LINEAGE_COLUMNS if "source_file" in readings.columns else ()
    return readings.filter("reason IS NULL").selectExpr(
        *VALUE_COLUMNS, *lineage_columns, *extra_columns
    )


def select_quarantined_readings(readings: DataFrame) -> DataFrame:
    """Select the current readings that failed validation, with their raw values, failure reason and lineage."""
    return readings.filter("reason IS NOT NULL").selectExpr(
        *READING_KEY,
        "value_text",
        "reason",
        "run_id",
        "source_file",
        "source_page",
        "source_offset",
        "loaded_at_utc",
    )


def _build_aligned_ts_expr(
    ts_column: str, shift_hours: int = FORECAST_SHIFT_HOURS
) -> str:
    return f"IF(series_type = {literal(FORECAST)}, {ts_column} + INTERVAL {shift_hours} HOURS, {ts_column})"


def with_local_date(df: DataFrame) -> DataFrame:
    """Add each raw row's ``date_local`` after forecast alignment, or null if its period is malformed."""
    parsed = with_columns_no_pushdown(df, published_utc=parse_hour("period_text"))
    return with_columns_no_pushdown(
        parsed, date_local=calendar.local_date(_build_aligned_ts_expr("published_utc"))
    ).drop("published_utc")


def unpack_with_local_date(days: DataFrame) -> DataFrame:
    """Unpack packed days into readings and add ``date_local`` as in ``with_local_date``."""
    return unpack_days(days).selectExpr(
        "*", f"{calendar.local_date(_build_aligned_ts_expr('ts_utc'))} AS date_local"
    )


def get_source_hour_keys(hours: DataFrame) -> DataFrame:
    """Return the ``respondent`` and ``ts_utc`` keys of source readings that can contribute to the given aligned hours."""
    forecast_ts_expr = f"ts_utc - INTERVAL {FORECAST_SHIFT_HOURS} HOURS"
    return hours.selectExpr(
        "respondent", f"explode(array(ts_utc, {forecast_ts_expr})) AS ts_utc"
    )


def get_source_day_keys(days: DataFrame) -> DataFrame:
    """Return the ``respondent`` and ``period_text`` keys of packed days that can contribute to the given local days.

    Local time lags UTC, so each local day overlaps the same UTC date and the next one.
    """
    day_start_exprs = ", ".join(
        format_hour(f"CAST(date_local + {day_offset} AS TIMESTAMP_NTZ)")
        for day_offset in (0, 1)
    )
    return days.selectExpr(
        "respondent", f"explode(array({day_start_exprs})) AS period_text"
    )


def align_series(
    readings: DataFrame, shift_hours: int = FORECAST_SHIFT_HOURS
) -> DataFrame:
    """Shift forecasts to the hour they predict and put each value in its series' column, without aggregating rows."""
    return readings.selectExpr(
        "respondent",
        f"{_build_aligned_ts_expr('ts_utc', shift_hours)} AS ts_utc",
        *(
            f"IF(series_type = {literal(code)}, value_mw, NULL) AS {column}"
            for code, column in SERIES_COLUMNS.items()
        ),
    )


def pivot_packed_days(
    days: DataFrame, shift_hours: int = FORECAST_SHIFT_HOURS
) -> DataFrame:
    """Pivot packed days of current, valid readings into the rows of ``build_hourly_load``, in ``pack_hours`` format.

    A shifted day of forecasts spans two UTC days, so it is emitted for both, with the hour ``offset`` for each.
    """
    shifted = days.selectExpr(
        "*", f"IF(series_type = {literal(FORECAST)}, {shift_hours}, 0) AS shift"
    )
    split_days = shifted.selectExpr(
        "*", "explode(array(pmod(shift, 24), pmod(shift, 24) - 24)) AS offset"
    ).selectExpr(
        "respondent",
        "series_type",
        "values_mw",
        "offset",
        f"{parse_hour('period_text')} + CAST(shift - offset AS INTERVAL HOUR) AS ts_utc",
        f"IF(offset < 0, shiftright(hours, -offset), shiftleft(hours, offset)) & {2**24 - 1} AS present",
    )
    value_exprs = ", ".join(
        f"IF((present & {2**hour}) = 0, NULL, values_mw[{hour} - offset])"
        for hour in range(24)
    )
    aligned = split_days.filter("present != 0").selectExpr(
        "*", f"array({value_exprs}) AS mw"
    )

    def build_merge_expr(code: str) -> str:
        arrays_expr = f"collect_list(mw) FILTER (WHERE series_type = {literal(code)})"
        return f"""reduce(slice({arrays_expr}, 2, size({arrays_expr})), get({arrays_expr}, 0),
                          (day, layer) -> zip_with(day, layer, (a, b) -> greatest(a, b)))"""

    count_lambda = (
        "(counts, bits) -> transform(counts, (n, hour) -> n + getbit(bits, hour))"
    )
    return group_and_aggregate(
        aligned,
        ["respondent", "ts_utc"],
        "bit_or(present) AS hours",
        *(
            f"{build_merge_expr(code)} AS {column}"
            for code, column in SERIES_COLUMNS.items()
        ),
        f"reduce(collect_list(present), array_repeat(0L, 24), {count_lambda}) AS series_count",
    )


def build_hourly_load(
    readings: DataFrame, shift_hours: int = FORECAST_SHIFT_HOURS
) -> DataFrame:
    """Pivot readings to one row per respondent and aligned hour, with a column per series. Gaps are not filled.

    Packed input is pivoted before it is unpacked, which leaves far fewer rows to group.
    """
    if "values_mw" in readings.columns:
        return unpack_hours(
            pivot_packed_days(readings, shift_hours),
            *SERIES_COLUMNS.values(),
            "series_count",
        )
    return group_and_aggregate(
        align_series(readings, shift_hours),
        ["respondent", "ts_utc"],
        *(f"max({column}) AS {column}" for column in SERIES_COLUMNS.values()),
        "count(*) AS series_count",
    )


def apply_hourly_changes(hours: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply long-table changes to existing ``build_hourly_load`` rows and return only the affected rows.

    Hours left with no readings are omitted.
    """
    join_keys = ["respondent", "ts_utc"]
    series = SERIES_COLUMNS.items()
    hourly_changes = group_and_aggregate(
        changes.withColumn("ts_utc", expr(_build_aligned_ts_expr("ts_utc"))),
        join_keys,
        *(
            f"bool_or(series_type = {literal(code)}) AS changes_{column}"
            for code, column in series
        ),
        *(
            f"max(value_mw) FILTER (WHERE series_type = {literal(code)}) AS new_{column}"
            for code, column in series
        ),
        "count_if(change_type = 'insert') - count_if(change_type = 'delete') AS added",
    )
    return (
        hourly_changes.join(hours, join_keys, "left")
        .selectExpr(
            *join_keys,
            *(
                f"IF(changes_{column}, new_{column}, {column}) AS {column}"
                for _, column in series
            ),
            "coalesce(series_count, 0) + added AS series_count",
        )
        .filter("series_count > 0")
    )
