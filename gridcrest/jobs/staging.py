"""Building and amending the staging layer."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridcrest.frames import repartition_for_compute, union_by_name
from gridcrest.functions.calendar import partition_column_exprs, utc_now
from gridcrest.functions.literals import literal
from gridcrest.functions.parsing import parse_hour
from gridcrest.jobs import registers
from gridcrest.jobs.scopes import Scope, scope_of, years_around
from gridcrest.operators import load, revisions, weather
from gridcrest.session import materialize, measured
from gridcrest.skew import Summarizer
from gridcrest.sources import warehouse as tables
from gridcrest.sources.warehouse import Warehouse

# Where a staged reading came from, for those that no patch has replaced.
UNPATCHED_DEFAULTS = {
    "value_source": "'api'",
    "patched_reason": "CAST(NULL AS STRING)",
    "patched_at_utc": "CAST(NULL AS TIMESTAMP_NTZ)",
}

# What a patch puts in place of a rejected reading's columns. Bulk files name neither series nor units.
_NULL_NAME_COLUMNS = dict.fromkeys(
    ("respondent_name", "series_name", "value_units"), "CAST(NULL AS STRING)"
)
_PATCHED_COLUMNS = _NULL_NAME_COLUMNS | {
    "value_mw": "patch.value_mw",
    "source_file": "patch.source_file",
    "value_source": "'bulk_adjusted'",
    "patched_reason": "reason",
    "patched_at_utc": "patch.patched_at_utc",
    "reason": "NULL",
}


@contextmanager
def _cached(frame: DataFrame) -> Iterator[DataFrame]:
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def _with_columns(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    return rows.withColumns({name: expr(value) for name, value in columns.items()})


def read_patches(warehouse: Warehouse) -> DataFrame | None:
    return (
        warehouse.read(tables.LOAD_PATCHES)
        if warehouse.has(tables.LOAD_PATCHES)
        else None
    )


def with_patches(current: DataFrame, patches: DataFrame | None) -> DataFrame:
    """Current readings with their provenance, a patch standing in for each rejected one that has it."""
    sourced = _with_columns(current, UNPATCHED_DEFAULTS)
    if patches is None:
        return sourced
    patches = patches.selectExpr(*load.READING_KEY, "struct(*) AS patch")
    rejected = sourced.filter("reason IS NOT NULL").join(
        patches, list(load.READING_KEY), "left"
    )
    replaced = {
        name: value
        for name, value in _PATCHED_COLUMNS.items()
        if name in sourced.columns
    }
    return _with_columns(
        union_by_name(sourced.filter("reason IS NULL"), rejected),
        {
            name: f"IF(patch IS NULL, {name}, {value})"
            for name, value in replaced.items()
        },
    ).drop("patch")


def get_valid_patched_days(days: DataFrame, patches: DataFrame | None) -> DataFrame:
    """The valid values of some current days, and the patches of their rejected ones, still packed."""
    columns = (*load.READING_KEY, "hours", "values_mw")
    valid = days.filter("reason IS NULL").select(*columns)
    if patches is None:
        return valid
    patched = with_patches(
        load.unpack_days(days.filter("reason IS NOT NULL")), patches
    ).filter("reason IS NULL")
    return union_by_name(
        valid, load.pack_days(patched.select(*load.READING_KEY, "ts_utc", "value_mw"))
    )


def resolving(current: DataFrame) -> AbstractContextManager[DataFrame]:
    """Some current days, resolved once for all the writes of a block.

    They come with the ``summer`` and ``year`` that they are filed under, and in that order. Both are the same for a
    whole UTC day, so days are sorted rather than readings.
    """
    dated = current.selectExpr("*", f"{parse_hour('period_text')} AS midnight")
    filed = dated.selectExpr("* EXCEPT (midnight)", *partition_column_exprs("midnight"))
    return _cached(filed.sortWithinPartitions("summer", "year", *load.READING_KEY))


def write_readings(warehouse: Warehouse, patched: DataFrame) -> DataFrame:
    """Replace the long table with the valid ones among the rows of ``with_patches``."""
    filing = ("summer", "year") if "summer" in patched.columns else ()
    return warehouse.replace(
        tables.LOAD_READINGS,
        load.select_valid_readings(patched, *UNPATCHED_DEFAULTS, *filing),
    )


def write_quarantine(warehouse: Warehouse, patched: DataFrame) -> DataFrame:
    """Replace the load quarantine with the invalid ones among the rows of ``with_patches``."""
    return warehouse.replace(
        tables.LOAD_QUARANTINE, load.select_quarantined_readings(patched)
    )


def write_hourly(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Replace the wide table. Only here are forecasts shifted; raw and long rows keep their published times.

    The calendar bounds a respondent's readings, so one shuffle serves both the pivot and the table's buckets.
    """
    return warehouse.replace(
        tables.LOAD_HOURLY,
        load.build_hourly_load(repartition_for_compute(readings, "respondent")),
    )


def rebuild_load_staging(warehouse: Warehouse, runs: DataFrame | None = None) -> None:
    """Rebuild the long, quarantine and wide tables together, from the whole raw store or from some of its runs."""
    with warehouse.transaction():
        raw = warehouse.load.read()
        # Packed apart, because a union between the scan and the packing would copy every raw row.
        parts = warehouse.load.rows([0]), warehouse.load.rows(warehouse.load.batches())
        days = union_by_name(
            *(
                load.validate_and_pack_days(rows.drop("raw_row", "row_no"))
                for rows in parts
            )
        )
        runs = raw.runs if runs is None else runs
        newest = load.resolve_current_days(
            days, runs, warehouse.load.run_sizes(), raw.summarizer("run_id")
        )
        patches = read_patches(warehouse)
        with resolving(newest) as current:
            resolved = with_patches(load.unpack_days(current), patches)
            write_quarantine(warehouse, resolved)
            write_readings(warehouse, resolved)
            write_hourly(warehouse, get_valid_patched_days(current, patches))


def ensure_load_staging(warehouse: Warehouse) -> None:
    """Rebuild load staging unless all three tables are current."""
    if not all(map(warehouse.is_current, tables.LOAD_STAGING)):
        rebuild_load_staging(warehouse)


def require_hourly(warehouse: Warehouse) -> None:
    """Raise if the wide table has never been built, and rebuild load staging if it has fallen behind."""
    warehouse.require(tables.LOAD_HOURLY)
    if not warehouse.is_current(tables.LOAD_HOURLY):
        rebuild_load_staging(warehouse)


def _is_hourly_in_sync(warehouse: Warehouse) -> bool:
    """Whether the wide table holds just the readings that the long table now has."""
    long = warehouse.notes(tables.LOAD_READINGS)
    wide = warehouse.notes(tables.LOAD_HOURLY)
    return wide.get("built_from") == long.get("built_from", {}) | {
        tables.LOAD_READINGS: long.get("revision")
    }


def upsert_readings(
    warehouse: Warehouse, current: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Put some current readings into the long, quarantine and wide tables, and return the differences of each.

    The wide table takes the long table's differences. Only if the two were built apart is the long table read again.
    """

    def merge(table: str, keys: DataFrame, during: str, rows: DataFrame) -> DataFrame:
        scope = Scope(keys.select(*warehouse.table(table).key), during)
        return warehouse.merge(table, scope.read(warehouse, table), rows)

    with (
        warehouse.transaction(),
        measured(with_patches(current, read_patches(warehouse))) as resolved,
    ):
        valid = load.select_valid_readings(resolved, *UNPATCHED_DEFAULTS)
        rejected = load.select_quarantined_readings(resolved)
        in_step = _is_hourly_in_sync(warehouse)
        readings = merge(
            tables.LOAD_READINGS, resolved, years_around(resolved, "ts_utc"), valid
        )
        quarantine = merge(tables.LOAD_QUARANTINE, resolved, "true", rejected)
        with (
            scope_of(
                load.align_series(readings).select("respondent", "ts_utc"), "ts_utc"
            ) as hours,
            measured(hours.read(warehouse, tables.LOAD_HOURLY)) as stored,
        ):
            if in_step:
                wide = load.apply_hourly_changes(stored, readings)
            else:
                parts = Scope(load.get_source_hour_keys(hours.keys), hours.during)
                wide = load.build_hourly_load(
                    parts.read(warehouse, tables.LOAD_READINGS)
                )
            hourly = warehouse.merge(
                tables.LOAD_HOURLY,
                stored,
                wide.join(hours.keys, hours.keys.columns, "left_semi"),
            )
    return readings, quarantine, hourly


def patch_demand(
    warehouse: Warehouse, bulk: DataFrame, patched_at: datetime | None = None
) -> None:
    """Rescue the quarantined demand hours that have a plausible bulk figure, building staging first if need be.

    Patches have a table of their own, and raw rows are not touched. So they outlast later loads, with their time, for
    as long as the source has no valid reading for their hour.
    """
    with warehouse.transaction():
        ensure_load_staging(warehouse)
        quarantine = warehouse.read(tables.LOAD_QUARANTINE)
        stamp = f"{literal(patched_at or utc_now())} AS patched_at_utc"
        new = materialize(
            revisions.bulk_patches(quarantine, bulk).selectExpr("*", stamp)
        )
        if new.isEmpty():
            return
        earlier = read_patches(warehouse)
        warehouse.replace(
            tables.LOAD_PATCHES, new if earlier is None else union_by_name(earlier, new)
        )
        rescued = quarantine.join(new, list(load.READING_KEY), "left_semi").drop(
            "reason"
        )
        upsert_readings(
            warehouse,
            load.validate_readings(_with_columns(rescued, _NULL_NAME_COLUMNS)),
        )


def split_observations(
    warehouse: Warehouse, classified: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the valid and the rejected station readings to their two tables, and return both as stored."""
    with (
        warehouse.transaction(),
        _cached(
            classified.drop("quality_code", "report_type", "received_at_utc")
        ) as judged,
    ):
        return (
            warehouse.replace(tables.WEATHER_READINGS, weather.valid_readings(judged)),
            warehouse.replace(
                tables.WEATHER_QUARANTINE, weather.quarantined_readings(judged)
            ),
        )


def build_composite_with_source(readings: DataFrame, source: str) -> DataFrame:
    """The composite of some valid readings as it is stored, every hour with its ``source``."""
    return weather.composite(weather.station_hours(readings)).selectExpr(
        "*", f"{literal(source)} AS source"
    )


def get_hot_source_summarizer(warehouse: Warehouse) -> Summarizer:
    """For a join of the feed on ``source_id``: its hot values, from a summary that is stored on first use."""
    return partial(warehouse.history.summary, "weather_obs", "source_id")


def read_valid_feed_readings(
    warehouse: Warehouse, stations: DataFrame, wanted: str = "true"
) -> DataFrame:
    """The valid readings, with their ``source_id``, among the rows of the feed that meet a condition."""
    observations = warehouse.history.table("weather_obs").filter(wanted)
    classified = weather.classify(
        weather.join_stations(
            observations, stations, get_hot_source_summarizer(warehouse)
        )
    )
    return weather.valid_readings(classified, "source_id")


def rebuild_feed_composite(
    warehouse: Warehouse, stations: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Replace the feed's composite, from all its rows or those received before some time. Snapshots are not touched."""
    with warehouse.transaction():
        received = f"received_at_utc < {literal(until)}" if until else "true"
        observations = warehouse.history.table("weather_obs").filter(received)
        days = weather.station_days(
            observations, stations, get_hot_source_summarizer(warehouse)
        )
        composite = warehouse.replace(
            tables.COMPOSITES[tables.FEED],
            build_composite_with_source(days, tables.FEED),
        )
        registers.note(warehouse, tables.FEED_STATIONS, stations)
    return composite
