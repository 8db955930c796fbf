"""Lazily derived staging and mart layers over a directory of input tables."""

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridcrest.frames import repartition_for_compute
from gridcrest.functions import calendar
from gridcrest.functions.literals import literals
from gridcrest.jobs import staging
from gridcrest.operators import features, load, marts, weather
from gridcrest.operators.savings import DEFAULT_PRICES, Prices
from gridcrest.session import make_scratch_path
from gridcrest.skew import Summarizer
from gridcrest.sources import warehouse as tables
from gridcrest.sources.landing import LandingFolder, restore_files
from gridcrest.sources.raw import RawLoadSnapshot, run_sizes
from gridcrest.sources.tables import SCHEMAS, read_table
from gridcrest.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Options:
    """Configuration options shared by all queries."""

    # Summers that ended before this date are complete. Fixed so that results do not depend on the current date.
    as_of: date = date(2026, 7, 17)
    # Evaluation year for demand forecasts. Earlier years are the training set; later years are the final holdout.
    test_year: int = 2023
    seed: int = 42
    prices: Prices = DEFAULT_PRICES
    # Warehouse directory. If unset, queries read only the input tables and write to a scratch directory.
    output_dir: str | None = None
    # Temperature source: the ``weather_obs`` feed, or the snapshots loaded into the warehouse.
    weather: str = tables.FEED
    # Landing directories to read instead of the ``load_files`` and ``weather_files`` archive tables.
    load_landing: str | None = None
    weather_landing: str | None = None


DEFAULT_OPTIONS = Options()


def _validate_and_pack_days(df: DataFrame, lineage: bool) -> DataFrame:
    return load.validate_and_pack_days(
        df.drop("raw_row", "row_no") if lineage else load.drop_lineage(df)
    )


class Dataset:
    """Exposes each layer as a lazy DataFrame over the input tables and the warehouse, if one is configured.

    A layer stored in the warehouse is read from there, unless an upstream table has changed or it was built from a
    different weather source. Otherwise it is derived from its upstream layers, back to the raw rows, which include the
    runs loaded into the warehouse. All layers use the same snapshot: the latest commit at the time of the first read.

    Spark cannot push predicates on local dates or pivoted columns down through parsing and pivoting. The ``for_...``
    methods push them down manually, pruning at the scan any raw and stored rows that cannot affect a query's result.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.options = options
        self._wanted = dict.fromkeys(
            ("series", "periods", "observations", "stored"), "true"
        )
        self._warehouse = cache(
            lambda: Warehouse(
                spark,
                options.output_dir or make_scratch_path(spark, "warehouse"),
                history_dir=data_dir,
            )
        )
        self._state = cache(lambda: self.warehouse.at())

    @property
    def warehouse(self) -> Warehouse:
        """The output warehouse. Its raw load store is seeded from the input tables."""
        return self._warehouse()

    def _loaded(self) -> RawLoadSnapshot | None:
        return (
            self._state().load.read()
            if self.options.output_dir and self._state().load.batches()
            else None
        )

    def _layer(
        self, table: str, build_fn: Callable[[], DataFrame], any_weather: bool = False
    ) -> DataFrame:
        if self.options.output_dir and self._state().is_current(
            table, None if any_weather else self.options.weather
        ):
            return self._state().read(table, self._wanted["stored"])
        return build_fn()

    def table(self, name: str) -> DataFrame:
        """Read an input table, including any batches loaded into the warehouse."""
        if name in ("load_landed", "load_runs", "load_series_runs") and (
            snapshot := self._loaded()
        ):
            return getattr(snapshot, name.removeprefix("load_")).select(
                StructType.fromDDL(SCHEMAS[name]).names
            )
        return read_table(self.spark, self.data_dir, name)

    @property
    def landed(self) -> DataFrame:
        return self._wanted_rows(self.table("load_landed"))

    @property
    def observations(self) -> DataFrame:
        return self.table("weather_obs").filter(self._wanted["observations"])

    def _named_landing(self, archive_table: str) -> str | None:
        return {
            "load_files": self.options.load_landing,
            "weather_files": self.options.weather_landing,
        }[archive_table]

    def landing_dir(self, archive_table: str) -> str:
        """Return the landing directory for ``load_files`` or ``weather_files``, extracting the table if none is set."""
        return self._named_landing(archive_table) or restore_files(
            self.table(archive_table)
        )

    def landing(self, archive_table: str) -> LandingFolder:
        return LandingFolder.open(self.spark, self.landing_dir(archive_table))

    def landed_files(self, archive_table: str) -> DataFrame:
        """Read the files in the landing directory."""
        return self.landing(archive_table).read()

    def files(self, archive_table: str) -> DataFrame:
        """Read the files from the configured landing directory, or directly from the archive table if none is set."""
        return (
            self.landed_files(archive_table)
            if self._named_landing(archive_table)
            else self.table(archive_table)
        )

    def for_series(self, *series_types: str) -> Self:
        return self._narrowed(series=f"series_type IN ({literals(series_types)})")

    def for_summers(self) -> Self:
        return self._during(calendar.may_be_summer, calendar.SUMMER_PARTITION_FILTER)

    def for_dates(self, first: date | None = None, last: date | None = None) -> Self:
        return self._during(
            lambda col: calendar.utc_text_range_filter(col, first, last),
            calendar.year_partition_filter(first, last),
        )

    def _during(self, filter_fn: Callable[[str], str], stored_filter: str) -> Self:
        return self._narrowed(
            periods=filter_fn("period_text"),
            observations=filter_fn("date_text"),
            stored=stored_filter,
        )

    def _narrowed(self, **predicates: str) -> Self:
        filtered = copy(self)
        filtered._wanted = {
            name: f"{expr} AND {predicates.get(name, 'true')}"
            for name, expr in self._wanted.items()
        }
        return filtered

    def _wanted_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(f"{self._wanted['series']} AND {self._wanted['periods']}")

    def _summarizer(self, table: str, key_col: str) -> Summarizer:
        return lambda: self._state().history.summary(table, key_col)

    def _raw_load(self) -> tuple[DataFrame, DataFrame, Summarizer]:
        if snapshot := self._loaded():
            return (
                self._wanted_rows(snapshot.rows),
                snapshot.runs,
                snapshot.summarizer("run_id"),
            )
        return (
            self.landed,
            self.table("load_runs"),
            self._summarizer("load_landed", "run_id"),
        )

    def versions(self) -> DataFrame:
        return load.join_complete_runs(*self._raw_load())

    def packed_versions(self, lineage: bool = True) -> DataFrame:
        """Return ``versions``, validated and packed by day."""
        raw_df, runs_df, summarizer = self._raw_load()
        return load.join_complete_runs(
            _validate_and_pack_days(raw_df, lineage), runs_df, summarizer
        )

    def current_days(self, lineage: bool = True) -> DataFrame:
        """Return the packed days, keeping only the latest version of each hour."""
        raw_df, runs_df, summarizer = self._raw_load()
        return load.resolve_current_days(
            _validate_and_pack_days(raw_df, lineage),
            runs_df,
            run_sizes(raw_df),
            summarizer,
        )

    def patches(self) -> DataFrame | None:
        return staging.read_patches(self._state()) if self.options.output_dir else None

    def current(self, lineage: bool = True) -> DataFrame:
        """Return the latest reading per period, always resolved from the raw rows, with warehouse patches applied."""
        return staging.with_patches(
            load.current_readings(self.packed_versions(lineage)), self.patches()
        )

    def readings(self) -> DataFrame:
        """Return the valid readings without lineage columns."""
        df = self._layer(
            tables.LOAD_READINGS,
            lambda: load.select_valid_readings(self.current(lineage=False)),
        )
        return df.filter(self._wanted["series"]).select(*load.VALUE_COLUMNS)

    def series(self) -> DataFrame:
        """Return ``readings`` as pivot input, left packed by day when they must be resolved from the raw rows."""

        def resolve_from_raw() -> DataFrame:
            return staging.get_valid_patched_days(
                self.current_days(lineage=False), self.patches()
            )

        return self._layer(tables.LOAD_READINGS, resolve_from_raw).filter(
            self._wanted["series"]
        )

    def classified_observations(self) -> DataFrame:
        summarizer = self._summarizer("weather_obs", "source_id")
        return weather.classify(
            weather.join_stations(
                self.observations, self.table("weather_stations"), summarizer
            )
        )

    def station_days(self) -> DataFrame:
        """Return the valid station readings that have a temperature, packed by day."""
        summarizer = self._summarizer("weather_obs", "source_id")
        return weather.station_days(
            self.observations, self.table("weather_stations"), summarizer
        )

    def _wide(self) -> DataFrame:
        return self._layer(
            tables.LOAD_HOURLY, lambda: load.build_hourly_load(self.series())
        )

    def _composite(self) -> DataFrame:
        table = tables.COMPOSITES[self.options.weather]
        if self.options.weather == tables.SNAPSHOT:
            return self._state().read(table, self._wanted["stored"])
        return self._layer(
            table, lambda: weather.composite(weather.station_hours(self.station_days()))
        )

    def reading_hours(self) -> DataFrame:
        """Return ``load_hours`` in long format, one row per reading, so single-series metrics can skip the pivot."""
        return marts.with_local_time(load.align_series(self.readings()))

    def load_hours(self) -> DataFrame:
        """Return the hourly mart without temperatures."""
        return marts.with_local_time(self._wide())

    def _hours_with_weather(self) -> DataFrame:
        def pivot_series() -> DataFrame:
            # Rows per respondent are bounded by the date range, so the pivot and respondents join can share a shuffle.
            df = repartition_for_compute(self.series(), "respondent")
            return (
                load.pivot_packed_days(df)
                if "values_mw" in df.columns
                else load.build_hourly_load(df)
            )

        return marts.hourly_mart(
            self._layer(tables.LOAD_HOURLY, pivot_series),
            self._composite(),
            self.table("respondents"),
        )

    def hourly(self) -> DataFrame:
        return self._layer(tables.HOURLY_MART, self._hours_with_weather)

    def daily(self) -> DataFrame:
        return self._layer(tables.DAILY_MART, lambda: marts.daily_mart(self.hourly()))

    def daily_peaks(self) -> DataFrame:
        """Return the daily mart for callers that do not need temperatures."""
        return self._layer(
            tables.DAILY_MART,
            lambda: marts.daily_peaks(self.readings()),
            any_weather=True,
        )

    def labels(self) -> DataFrame:
        """Return summer days with their peaks and labels."""
        return marts.label_summers(self.for_summers().daily_peaks(), self.options.as_of)

    def load_days(self) -> DataFrame:
        """Return summer days with their peaks, labels and all features except temperature."""
        return features.summer_days(
            self.for_summers().daily_peaks(), self.options.as_of
        )

    def summer_days(self) -> DataFrame:
        """Return summer days with their peaks, labels and all features."""
        return features.summer_days(self.for_summers().daily(), self.options.as_of)
