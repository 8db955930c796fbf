"""Format Python values as Spark SQL literals."""

from collections.abc import Iterable
from datetime import date, datetime

Value = str | bool | int | float | date | datetime | None


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Floats become ``DOUBLE`` and datetimes become ``TIMESTAMP_NTZ``."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{float(value)!r}D"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def literals(values: Iterable[Value]) -> str:
    """Format values as a comma-separated list of literals, for use inside ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))
