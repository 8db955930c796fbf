"""Strict parsers for raw source strings. Input that does not exactly match the expected format becomes null."""

from gridcrest.functions.calendar import EPOCH
from gridcrest.functions.literals import literal

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR = _DATE + "T[0-9]{2}"
_SECOND = _HOUR + ":[0-9]{2}:[0-9]{2}"
# Captures year, month, day, hour, minute, second, fraction and offset, in ISO 8601 extended or basic format.
_ZONED_TIMESTAMP = (
    "((?!0000)[0-9]{4})-?([0-9]{2})-?([0-9]{2})T([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,]([0-9]+))?)?)?"
    "(Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
)
_NUMBER = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+ *+"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def parse_number(text: str) -> str:
    """Parse a finite decimal number in ASCII digits, with optional sign, fraction, exponent and surrounding spaces."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {matches(text, _NUMBER)} AND abs({number}) < double('inf') THEN {number} END"


def parse_hour(text: str) -> str:
    """A real hour written as ``2023-07-01T20``."""
    return (
        f"CASE WHEN {matches(text, _HOUR)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def format_hour(ts: str) -> str:
    """Format a timestamp as the hour string that ``parse_hour`` accepts."""
    return f"replace(substr(string({ts}), 1, 13), ' ', 'T')"


def parse_second(text: str) -> str:
    """A real time written as ``2023-07-01T19:54:00``."""
    return (
        f"CASE WHEN {matches(text, _SECOND)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def parse_zoned_time(text: str) -> str:
    """Parse an ISO 8601 timestamp with ``Z`` or a numeric offset into UTC. Without either it is ambiguous and yields null."""
    extended_format = f"regexp_replace({text}, {literal(_ZONED_TIMESTAMP)}, '$1-$2-$3T$4:$5:$6.$70$8')"
    zero_filled = f"regexp_replace({extended_format}, ':(?=[:.])', ':00')"
    since_epoch = f"unix_micros(try_cast({zero_filled} AS TIMESTAMP_LTZ)) * INTERVAL '0.000001' SECOND"
    return (
        f"CASE WHEN {matches(text, _ZONED_TIMESTAMP)} THEN {EPOCH} + {since_epoch} END"
    )
