"""The streaming state table that stores the current reading for each period."""

from pyspark.sql import DataFrame, SparkSession

from gridcrest.frames import group_and_aggregate
from gridcrest.functions.parsing import parse_hour
from gridcrest.operators.load import READING_KEY, unpack_with_local_date
from gridcrest.sources.batches import KeyedTable

_SCHEMA = """
    respondent string, series_type string, period_text string,
    parts array<struct<
        run_id: string, completed_at_utc: timestamp_ntz, reason: string, hours: int, values_mw: array<double>>>"""
_PART_STRUCT_EXPR = "struct(run_id, completed_at_utc, reason, hours, values_mw)"
_LEGACY_FORMAT_ERROR_EXPR = "raise_error('These readings were stored hour by hour. Replay the stream into a new warehouse.')"


class CurrentReadings:
    """Current readings, both valid and invalid, stored as one row per series and UTC day.

    Each row holds one packed day for every version that is current in any of its hours, so at most 24. Lookups, upserts
    and deduplication by key therefore shuffle daily rows rather than individual readings.
    """

    def __init__(self, spark: SparkSession, path: str):
        day_start = parse_hour("period_text")
        self._days = KeyedTable(
            spark,
            path,
            _SCHEMA,
            READING_KEY,
            f"year({day_start}) * 100 + month({day_start})",
        )

    def read(self) -> DataFrame:
        """Return one row per respondent, series and period."""
        return unpack_with_local_date(self.read_days()).select(
            *READING_KEY,
            "run_id",
            "completed_at_utc",
            "ts_utc",
            "date_local",
            "value_mw",
            "reason",
        )

    def read_days(self, scope_df: DataFrame | None = None) -> DataFrame:
        """Return all packed days, or those matching the scope's ``respondent``, ``period_text`` and optional ``series_type``."""
        return self._days.read(scope_df).selectExpr(
            *READING_KEY, f"inline(coalesce(parts, {_LEGACY_FORMAT_ERROR_EXPR}))"
        )

    def upsert(self, days_df: DataFrame) -> None:
        """Upsert the days that have a part flagged ``is_new``. The input must include all current parts of each day."""
        grouped_df = group_and_aggregate(
            days_df,
            READING_KEY,
            f"collect_list({_PART_STRUCT_EXPR}) AS parts",
            "bool_or(is_new) AS is_new",
        )
        self._days.upsert(grouped_df.filter("is_new"))
