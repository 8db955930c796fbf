"""The warehouse: raw, staging and mart layers stored as Parquet tables under one root, alongside CSV feeds."""

from contextlib import AbstractContextManager
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gridcrest.session import materialize
from gridcrest.sources.batches import BatchTable, KeyedTable, differences
from gridcrest.sources.csv_feeds import Feed
from gridcrest.sources.current_readings import CurrentReadings
from gridcrest.sources.raw import (
    LOAD_RUNS,
    RAW_ROW_SCHEMA,
    REJECTED_READING_SCHEMA,
    HistoricalTables,
    LoadStore,
    WeatherStore,
)
from gridcrest.sources.versions import CommitLog, VersionedTable

FINGERPRINTS = "raw/fingerprints"
LOAD_PATCHES = "staging/load_patches"
LOAD_READINGS = "staging/load_readings"
LOAD_QUARANTINE = "staging/load_quarantine"
LOAD_HOURLY = "staging/load_hourly"
WEATHER_READINGS = "staging/weather_readings"
WEATHER_QUARANTINE = "staging/weather_quarantine"
WEATHER_COMPOSITE = "staging/weather_composite"
HOURLY_MART = "marts/hourly"
DAILY_MART = "marts/daily"
PEAK_MART = "marts/daily_peaks"
LABEL_MART = "marts/summer_labels"
FEATURE_MART = "marts/summer_features"
MART_AREAS = "registers/mart_areas"
FEED_STATIONS = "registers/feed_stations"
FEATURE_COVERAGE = "reports/feature_coverage"
LANDING_OUTCOMES = "reports/landing_outcomes"
HEADLINES = "reports/headlines"
DISPATCH_NOTICES = "reports/dispatch_notices"
DEMAND_MODELS = "models/demand"
SHARED_CLASSIFIER = "models/shared_classifier"

LOAD_STAGING = (LOAD_READINGS, LOAD_QUARANTINE, LOAD_HOURLY)
MARTS = (HOURLY_MART, DAILY_MART, LABEL_MART, FEATURE_MART)

# Temperatures come from station file snapshots or from the archive's readings feed. The two sources differ, so each has
# its own composite table, and a mart reads all of its hours from a single source.
SNAPSHOT, FEED = "snapshot", "feed"
COMPOSITES = {source: f"{WEATHER_COMPOSITE}/{source}" for source in (SNAPSHOT, FEED)}

_HOUR = ("respondent", "ts_utc")
_AREA_HOUR = ("area", "ts_utc")
_DAILY_LAYOUT = {"key": ("respondent", "date_local"), "dated_by": "date_local"}

# Storage layouts of the large tables. Those without an "order" are already sorted by the jobs that build them.
_TABLE_LAYOUTS = {
    FINGERPRINTS: {"key": ("feed", "file_path")},
    LOAD_READINGS: {
        "key": ("respondent", "series_type", "ts_utc"),
        "dated_by": "ts_utc",
        "unsearched": (
            "respondent_name",
            "series_name",
            "value_units",
            "source_run_id",
            "source_file",
            "value_source",
        ),
    },
    LOAD_QUARANTINE: {"key": ("respondent", "series_type", "period_text")},
    LOAD_HOURLY: {
        "key": _HOUR,
        "dated_by": "ts_utc",
        "order": _HOUR,
        "bucketed_by": "respondent",
    },
    **dict.fromkeys(
        COMPOSITES.values(),
        {"key": _AREA_HOUR, "dated_by": "ts_utc", "order": _AREA_HOUR},
    ),
    HOURLY_MART: {"key": _HOUR, "dated_by": "ts_utc", "order": _HOUR},
    DAILY_MART: _DAILY_LAYOUT,
    LABEL_MART: _DAILY_LAYOUT,
    FEATURE_MART: _DAILY_LAYOUT,
}

# Upstream dependencies of each table. A mart with temperatures also depends on its weather source's composite.
_LOAD_TABLES = (LOAD_RUNS, LOAD_PATCHES, LOAD_READINGS, LOAD_HOURLY)
_UPSTREAM_TABLES = {
    LOAD_READINGS: (LOAD_RUNS, LOAD_PATCHES),
    LOAD_QUARANTINE: (LOAD_RUNS, LOAD_PATCHES),
    LOAD_HOURLY: (LOAD_RUNS, LOAD_PATCHES, LOAD_READINGS),
    HOURLY_MART: _LOAD_TABLES,
    PEAK_MART: _LOAD_TABLES,
    LABEL_MART: _LOAD_TABLES,
    DAILY_MART: (*_LOAD_TABLES, HOURLY_MART),
    FEATURE_MART: (*_LOAD_TABLES, HOURLY_MART, DAILY_MART),
    FEATURE_COVERAGE: (FEATURE_MART,),
    MART_AREAS: (HOURLY_MART,),
    FEED_STATIONS: (COMPOSITES[FEED],),
}


class MissingTableError(RuntimeError):
    """A job requires a table that has not been built."""


class InconsistentMartsError(RuntimeError):
    """The marts were built from different states of the warehouse, so their rows must not be joined."""


class LiveTables:
    """The tables maintained by streaming jobs and incremental refreshes."""

    def __init__(self, spark: SparkSession, root: str):
        def make_keyed_table(
            name: str, key_schema: str, value_schema: str, shard_expr: str
        ) -> KeyedTable:
            key_columns = [column.split()[0] for column in key_schema.split(",")]
            return KeyedTable(
                spark,
                f"{root}/{name}",
                f"{key_schema}, {value_schema}",
                key_columns,
                shard_expr,
            )

        utc_month = "year(ts_utc) * 100 + month(ts_utc)"
        run_month = "try_cast(left(run_folder, 6) AS INT)"
        day_key_schema = "respondent string, date_local date"
        series_key_schema = "respondent string, run_folder string, series_folder string"

        self.readings = CurrentReadings(spark, f"{root}/current_readings")
        self.daily_peaks = make_keyed_table(
            "daily_peaks",
            day_key_schema,
            "daily_peak_mw double, hour_of_peak int, df_peak_mw double, demand_hours bigint",
            "year(date_local)",
        )
        self.alarms = make_keyed_table(
            "peak_alarms",
            day_key_schema,
            "df_peak_mw double, s2d_top5_cutoff double, floor_mw double, bar_mw double, alarm boolean",
            "year(date_local)",
        )
        self.station_hours = make_keyed_table(
            "station_hours",
            "station string, ts_utc timestamp_ntz",
            "area string, weight double, observed_at_utc timestamp_ntz, temp_c double",
            utc_month,
        )
        self.composite = make_keyed_table(
            "weather_composite",
            "area string, ts_utc timestamp_ntz",
            "temp_composite_c double, n_stations bigint",
            utc_month,
        )
        self.landed_files = make_keyed_table(
            "landed_files",
            "file_path string",
            f"""{series_key_schema}, size_bytes bigint, is_broken boolean, n_rows bigint, declared_rows bigint,
                run_complete boolean""",
            run_month,
        )
        self.readiness = make_keyed_table(
            "series_readiness",
            series_key_schema,
            "n_pages bigint, broken_pages bigint, n_rows bigint, declared_rows bigint, is_ready boolean",
            run_month,
        )
        self.page_rows = BatchTable(spark, f"{root}/page_rows", RAW_ROW_SCHEMA)
        self.weather_quarantine = BatchTable(
            spark, f"{root}/weather_quarantine", REJECTED_READING_SCHEMA
        )


class Warehouse:
    """All tables under one root. Raw tables are append-only; every other table is built from its upstream layer.

    Nothing is overwritten, so a failed or interrupted job leaves the previous versions readable. Each derived table
    records its upstream revisions, which determine whether it is up to date and consistent with the other tables.
    """

    def __init__(self, spark: SparkSession, root: str, history_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.live = LiveTables(spark, f"{root}/live")
        self._history_dir = history_dir
        self._log = CommitLog(spark, root)

    @property
    def history(self) -> HistoricalTables:
        return HistoricalTables(self._log, self._history_dir)

    @property
    def load(self) -> LoadStore:
        return LoadStore(self._log, self.history)

    @property
    def weather(self) -> WeatherStore:
        return WeatherStore(self._log)

    def transaction(self) -> AbstractContextManager[int]:
        """Return a context manager that commits its writes atomically. Writes to the live tables are not covered."""
        return self._log.transaction()

    def commit_no(self) -> int:
        """Return the number of the commit being read or written, or 0 for a new warehouse."""
        return self._log.number()

    def at(self, commit_no: int | None = None) -> Self:
        """Return a read-only snapshot as of a commit (default: the latest), isolated from later writes."""
        snapshot = copy(self)
        snapshot._log = self._log.at(commit_no)
        return snapshot

    def marts(self, commit_no: int | None = None) -> Self:
        """Return a snapshot like ``at`` for joining marts. Raise unless all four exist and are mutually consistent."""
        snapshot = self.at(commit_no)
        snapshot.require(*MARTS)
        if conflicts := snapshot.disagreements():
            raise InconsistentMartsError(
                f"The marts of {self.root} disagree on {', '.join(conflicts)}; update them first."
            )
        return snapshot

    def disagreements(self) -> list[str]:
        """Return the tables for which the marts reflect different revisions or different weather sources."""
        states_by_table = {mart: {self._log.revision(mart)} for mart in MARTS}
        for metadata in map(self.notes, MARTS):
            for source, state in (
                metadata.get("built_from", {})
                | {WEATHER_COMPOSITE: metadata.get("weather")}
            ).items():
                states_by_table.setdefault(source, set()).add(state)
        return [
            source
            for source, states in states_by_table.items()
            if len(states - {None}) > 1
        ]

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self._log, name, **_TABLE_LAYOUTS.get(name, {}))

    def names(self) -> list[str]:
        return sorted(self._log.entries())

    def notes(self, table: str) -> dict:
        """Return a table's metadata: ``revision``, ``built_from`` lineage and any other fields recorded on write."""
        return self._log.entry(table)

    def replace(self, table: str, df: DataFrame, **metadata: str) -> DataFrame:
        """Write a new version of a table and return it as stored.

        A mart with temperatures records their source as ``weather``; the label mart records its ``as_of`` date.
        """
        with self.transaction():
            self._note(table, metadata)
            return self.table(table).replace(df)

    def merge(
        self, table: str, existing_df: DataFrame, new_df: DataFrame, **metadata: str
    ) -> DataFrame:
        """Replace the table rows in ``existing_df`` with ``new_df``. Only the changes are written and returned."""
        target = self.table(table)
        changes = materialize(differences(existing_df, new_df, target.key))
        with self.transaction():
            self._note(table, metadata)
            return changes.limit(0) if changes.isEmpty() else target.apply(changes)

    def _note(self, table: str, metadata: dict[str, str]) -> None:
        weather = (self.notes(table) | metadata).get("weather")
        sources = [
            *_UPSTREAM_TABLES.get(table, ()),
            *([COMPOSITES[weather]] if weather else []),
        ]
        self._log.record(
            table,
            **metadata,
            built_from={source: self._log.revision(source) for source in sources},
        )

    def read(
        self, table: str, period_filter: str = "true", matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a table. Hourly and daily tables can be filtered by a predicate on ``summer`` and ``year``."""
        self.require(table)
        return self.table(table).read(period_filter, matching)

    def unseen_changes(self, table: str, source: str) -> DataFrame | None:
        """Return the row-level changes to ``source`` since ``table`` was built from it, or None if unavailable."""
        return self.table(source).changes_since(self.notes(table)["built_from"][source])

    def has(self, table: str) -> bool:
        return self._log.revision(table) > 0

    def is_current(self, table: str, weather: str | None = None) -> bool:
        """Return whether the table exists, its upstream tables are unchanged, and it uses no other ``weather`` source."""
        log = self._log.at()
        metadata = log.entry(table)
        if not metadata or (weather and metadata.get("weather", weather) != weather):
            return False
        return all(
            log.revision(source) == revision
            for source, revision in metadata.get("built_from", {}).items()
        )

    def require(self, *tables: str) -> None:
        if missing := [table for table in tables if not self.has(table)]:
            raise MissingTableError(
                f"{self.root} has no finished {' or '.join(missing)}; build that first."
            )

    def publish(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Write a new version of a CSV feed and return it, read back with its declared schema."""
        name = f"feeds/{feed.name}"
        with self.transaction() as batch_no:
            self._log.record(
                name,
                revision=self._log.revision(name) + 1,
                version=f"batch_no={batch_no}",
            )
            feed.write(df, self.feed_folder(feed))
            return feed.read(self.spark, self.feed_folder(feed))

    def feed_folder(self, feed: Feed) -> str:
        """Return the folder containing a feed's current CSV files."""
        name = f"feeds/{feed.name}"
        self.require(name)
        return f"{self.root}/{name}/{self.notes(name)['version']}"
