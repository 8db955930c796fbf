"""The grid's local calendar. Timestamps are ``timestamp_ntz``, and nothing here depends on the session time zone."""

from datetime import UTC, date, datetime, timedelta

from gridcrest.functions.literals import literal

LOCAL_ZONE = "America/New_York"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# The first and last (month, day) of the peak season.
SUMMER_START = (6, 1)
SUMMER_END = (9, 30)

SUMMER_PARTITION_FILTER = "summer = 1"

_DAY = timedelta(days=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to record when a row was loaded or patched."""
    return datetime.now(UTC).replace(tzinfo=None)


def epoch_seconds(ts: str) -> str:
    return f"CAST({ts} - {EPOCH} AS BIGINT)"


def from_epoch_seconds(seconds: str) -> str:
    return f"({EPOCH} + CAST({seconds} AS INTERVAL SECOND))"


def local_time(ts_utc: str, zone: str = LOCAL_ZONE) -> str:
    """Convert a UTC timestamp to local time, with second precision.

    ``convert_timezone`` gives the same result but resolves the time zone for every row, which is many times slower.
    """
    local_ts = f"from_utc_timestamp(timestamp_seconds({epoch_seconds(ts_utc)}), {literal(zone)})"
    return from_epoch_seconds(f"unix_seconds({local_ts})")


def local_date(ts_utc: str, zone: str = LOCAL_ZONE) -> str:
    return f"CAST({local_time(ts_utc, zone)} AS DATE)"


def nearest_hour(ts: str) -> str:
    """Round a timestamp to the nearest hour; exactly half past rounds up."""
    return from_epoch_seconds(f"floor(({epoch_seconds(ts)} + 1800) / 3600) * 3600")


def hours_in_local_day(day: str, zone: str = LOCAL_ZONE) -> str:
    """Return the number of hours in a local date, which is 23 or 25 on daylight saving transitions."""

    def midnight_epoch_seconds(day_offset: int) -> str:
        local_midnight = (
            f"timestamp_seconds((unix_date({day}) + {day_offset}) * 86400L)"
        )
        return f"unix_seconds(to_utc_timestamp({local_midnight}, {literal(zone)}))"

    return f"CAST(({midnight_epoch_seconds(1)} - {midnight_epoch_seconds(0)}) DIV 3600 AS INT)"


def iso_weekday(day: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({day}) + 1)"


def is_weekend(day: str) -> str:
    return f"(weekday({day}) >= 5)"


def in_summer(day: str) -> str:
    return f"(month({day}) BETWEEN {SUMMER_START[0]} AND {SUMMER_END[0]})"


def summer_start(year: str) -> str:
    return f"make_date({year}, {SUMMER_START[0]}, {SUMMER_START[1]})"


def summer_end(year: str) -> str:
    return f"make_date({year}, {SUMMER_END[0]}, {SUMMER_END[1]})"


def last_complete_summer(as_of: date) -> int:
    """Return the latest year whose summer ended before the given date."""
    return as_of.year if as_of > date(as_of.year, *SUMMER_END) else as_of.year - 1


def may_be_summer(utc_text: str) -> str:
    """Build a predicate for UTC timestamp strings that may affect a local summer day, padded by a day on each side."""
    start_date = date(2000, *SUMMER_START) - _DAY
    end_date = date(2000, *SUMMER_END) + _DAY
    return f"(substr({utc_text}, 6, 5) BETWEEN '{start_date:%m-%d}' AND '{end_date:%m-%d}')"


def utc_text_range_filter(
    utc_text: str, start_date: date | None, end_date: date | None
) -> str:
    """Build a predicate for UTC timestamp strings that may affect a local date range, padded by a day on each side.

    Well-formed timestamps sort lexicographically, so the predicate is pushed down to the Parquet scan and skips whole
    row groups.
    """
    lower_bound = (
        f"{utc_text} >= '{start_date - _DAY}'"
        if start_date and start_date > date.min
        else "true"
    )
    upper_bound = (
        f"{utc_text} <= '{end_date + _DAY}T24'"
        if end_date and end_date < date.max
        else "true"
    )
    return f"({lower_bound} AND {upper_bound})"


def partition_column_exprs(date_or_ts: str) -> tuple[str, str]:
    """Derive partition columns from a date or UTC timestamp: ``summer`` (1 if it may affect a local summer day) and ``year``."""
    start_date = date(2000, *SUMMER_START) - _DAY
    end_date = date(2000, *SUMMER_END) + _DAY
    summer_flag = f"int(month({date_or_ts}) * 100 + day({date_or_ts}) BETWEEN {start_date:%m%d} AND {end_date:%m%d})"
    return f"{summer_flag} AS summer", f"year({date_or_ts}) AS year"


def year_partition_filter(start_date: date | None, end_date: date | None) -> str:
    """Build a predicate that prunes ``year`` partitions to a local date range, padded by a day on each side."""
    lower_bound = (
        f"year >= {(start_date - _DAY).year}"
        if start_date and start_date > date.min
        else "true"
    )
    upper_bound = (
        f"year <= {(end_date + _DAY).year}"
        if end_date and end_date < date.max
        else "true"
    )
    return f"({lower_bound} AND {upper_bound})"
