"""Raw layer storage for all versions of load observations and for snapshots of weather station files."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from gridcrest.frames import (
    group_and_aggregate,
    first_per_key,
    lookup_join,
    union_by_name,
)
from gridcrest.skew import KeySummary, Summarizer
from gridcrest.sources import filesystem
from gridcrest.sources.batches import BatchTable
from gridcrest.sources.tables import SCHEMAS, empty_table, read_table
from gridcrest.sources.versions import CommitLog, VersionedTable

LOAD_RUNS = "raw/load_runs"
WEATHER_RUNS = "raw/weather_runs"

RAW_ROW_SCHEMA = f"{SCHEMAS['load_landed']}, row_no int, raw_row string"
REJECTED_READING_SCHEMA = """
    station string, source_id string, date_text string, temperature_text string, ts_utc timestamp_ntz, temp_c double,
    reason string"""

# Join keys for raw load rows.
_LOAD_KEYS = ("run_id", "respondent")

_HISTORY_COUNTS_TABLE = "raw/history_counts"


def _read_summary(log: CommitLog, name: str) -> KeySummary:
    path = log.entry(f"raw/summaries/{name}").get("file")
    return (
        KeySummary(**json.loads(filesystem.read_text(log.spark, f"{log.root}/{path}")))
        if path
        else KeySummary()
    )


def _write_summary(log: CommitLog, name: str, summary: KeySummary, **metadata) -> None:
    table = f"raw/summaries/{name}"
    path = f"{table}/batch_no={log.number()}.{log.revision(table) + 1}.json"
    filesystem.write_text(log.spark, f"{log.root}/{path}", json.dumps(asdict(summary)))
    log.record(table, file=path, revision=log.revision(table) + 1, **metadata)


def run_sizes(landed_df: DataFrame) -> DataFrame:
    """Count raw rows, including duplicates, per ``run_id`` and ``respondent`` as ``copies``."""
    return group_and_aggregate(landed_df, _LOAD_KEYS, "count(*) AS copies")


def _count_rows(landed_df: DataFrame) -> DataFrame:
    """Count distinct and total rows per run. Hours are packed into a daily bitmask, so only daily rows are shuffled."""
    # substr on binary slices by offset, whereas on strings it scans character by character.
    period_expr = "binary(period_text)"
    hours = ",".join(f"{hour:02}" for hour in range(24))
    daily_df = group_and_aggregate(
        landed_df.selectExpr(
            "*",
            f"coalesce(find_in_set(string(substr({period_expr}, 12)), '{hours}'), 0) AS bit",
        ),
        [
            *_LOAD_KEYS,
            "series_type",
            f"IF(bit > 0, substr({period_expr}, 1, 11), {period_expr})",
        ],
        "bit_or(shiftleft(1L, bit)) AS periods",
        "count(*) AS copies",
    )
    return group_and_aggregate(
        daily_df,
        _LOAD_KEYS,
        "sum(bit_count(periods)) AS raw_rows",
        "sum(copies) AS copies",
    )


class HistoricalTables:
    """Read-only input tables that predate the warehouse and are read in place.

    Statistics that require a table scan are cached by the first write job that needs them, and are invalidated when the
    table's files change. On a cache miss, a reader computes them without storing the result.
    """

    def __init__(self, log: CommitLog, data_dir: str | None):
        self._log = log
        self._folder = data_dir

    def table(self, name: str) -> DataFrame:
        spark = self._log.spark
        return (
            read_table(spark, self._folder, name)
            if self._folder
            else empty_table(spark, SCHEMAS[name])
        )

    def summary(self, name: str, key: str) -> KeySummary:
        """Return a summary of the most frequent values in a table's key column."""
        fingerprint = self._stamp(name)
        if (
            self._log.entry(f"raw/summaries/history/{name}/{key}").get("stamp")
            == fingerprint
        ):
            return _read_summary(self._log, f"history/{name}/{key}")
        summary = KeySummary.of(self.table(name), key)
        if self._log.is_writing:
            _write_summary(
                self._log, f"history/{name}/{key}", summary, stamp=fingerprint
            )
        return summary

    def run_counts(self) -> DataFrame:
        """Count distinct (``raw_rows``) and total (``copies``) rows in ``load_landed`` per run and respondent."""
        counts_table = VersionedTable(self._log, _HISTORY_COUNTS_TABLE)
        fingerprint = self._stamp("load_landed")
        if self._log.entry(counts_table.name).get("stamp") == fingerprint:
            return counts_table.read()
        counts_df = _count_rows(self.table("load_landed"))
        if self._log.is_writing:
            counts_df = counts_table.replace(counts_df)
            self._log.record(counts_table.name, stamp=fingerprint)
            for key in _LOAD_KEYS:
                summary = KeySummary.of(counts_df, key, "copies")
                _write_summary(
                    self._log, f"history/load_landed/{key}", summary, stamp=fingerprint
                )
        return counts_df

    def run_sizes(self) -> DataFrame:
        """Return the ``run_sizes`` of ``load_landed``, using cached counts if they are up to date."""
        if self._log.entry(_HISTORY_COUNTS_TABLE).get("stamp") == self._stamp(
            "load_landed"
        ):
            return self.run_counts().drop("raw_rows")
        return run_sizes(self.table("load_landed"))

    def _stamp(self, name: str) -> str:
        return (
            filesystem.get_fingerprint(
                self._log.spark, f"{self._folder}/{name}.parquet"
            )
            if self._folder
            else ""
        )


@dataclass(frozen=True)
class RawLoadSnapshot:
    """A consistent snapshot of the raw load store. Rows and catalogs include ``batch_no``, which is 0 for history.

    A loaded run supersedes any historical rows that an interrupted load left under the same ID. A row is therefore
    valid only in the batch that the catalog lists for its run, and joining on both ``run_id`` and ``batch_no`` drops
    superseded rows at no extra cost.
    """

    rows: DataFrame
    runs: DataFrame
    series_runs: DataFrame
    history: HistoricalTables
    loaded_summary: Callable[[str], KeySummary]

    @cached_property
    def landed(self) -> DataFrame:
        """All raw rows, excluding superseded historical rows."""
        superseded_df = self.runs.filter("batch_no > 0").selectExpr(
            "run_id", "0L AS batch_no"
        )
        return lookup_join(
            self.rows,
            superseded_df,
            ["run_id", "batch_no"],
            "left_anti",
            self.summarizer("run_id"),
        )

    def summarizer(self, key: str) -> Summarizer:
        """Return a callable that provides the stored hot keys for joining the rows on ``run_id`` or ``respondent``."""
        return lambda: self.history.summary("load_landed", key) + self.loaded_summary(
            key
        )

    def row_counts(self, output_col: str) -> DataFrame:
        """Return the number of distinct rows per ``run_id``, using the stored counts."""
        loaded_df = self.runs.filter("batch_no > 0").selectExpr(
            "run_id", "raw_rows AS loaded_rows"
        )
        counts_df = union_by_name(self.history.run_counts(), loaded_df)
        return group_and_aggregate(
            counts_df,
            ["run_id"],
            f"coalesce(sum(loaded_rows), sum(raw_rows)) AS {output_col}",
        )


class LoadStore:
    """Append-only store for all versions of load observations.

    A load writes one batch each to the raw rows, the series catalog and the run catalog in a single transaction. Tables
    are partitioned by batch rather than by run, so loading a million runs produces only a few large files. Each run's
    ``raw_rows`` and a summary of hot runs and respondents are committed too, so reports and joins never recount rows.
    """

    def __init__(self, log: CommitLog, history: HistoricalTables):
        spark, root = log.spark, f"{log.root}/raw"
        self.log = log
        self.history = history
        self.landed = BatchTable(spark, f"{root}/load_landed", RAW_ROW_SCHEMA)
        self.runs = BatchTable(
            spark,
            f"{log.root}/{LOAD_RUNS}",
            f"{SCHEMAS['load_runs']}, manifest_json string, raw_rows bigint",
        )
        self.series_runs = BatchTable(
            spark,
            f"{root}/load_series_runs",
            f"{SCHEMAS['load_series_runs']}, first_period string, last_period string, manifest_json string",
        )

    def batches(self) -> list[int]:
        return self.log.batches(LOAD_RUNS)

    def catalog(
        self, batch_no: int, runs: DataFrame, series_runs_df: DataFrame
    ) -> None:
        """Register the runs written by the open transaction, so that their rows become visible on commit."""
        self.series_runs.write(series_runs_df, batch_no)
        self.runs.write(runs, batch_no)
        for key in _LOAD_KEYS:
            batch_summary = KeySummary.of(self.runs.read([batch_no]), key, "raw_rows")
            _write_summary(
                self.log,
                f"loaded/{key}",
                _read_summary(self.log, f"loaded/{key}") + batch_summary,
            )
        self.log.add_batch(LOAD_RUNS, batch_no)

    def rows(self, batches: Sequence[int]) -> DataFrame:
        """Read the raw rows of the given batches. Batch 0 is the historical data."""
        history_df = self._history("load_landed")
        return union_by_name(
            history_df if 0 in batches else history_df.limit(0),
            self.landed.read(list(filter(None, batches))),
        )

    def run_sizes(self) -> DataFrame:
        """Return the union of the ``run_sizes`` of the historical data and of the loaded batches."""
        return union_by_name(
            self.history.run_sizes(), run_sizes(self.landed.read(self.batches()))
        )

    def read(self) -> RawLoadSnapshot:
        log = self.log.at()
        batches = log.batches(LOAD_RUNS)
        runs_df = self.runs.read(batches)
        series_runs_df = self.series_runs.read(batches)
        return RawLoadSnapshot(
            self.rows([0, *batches]),
            union_by_name(self._history("load_runs"), runs_df),
            union_by_name(
                self._history("load_series_runs").join(runs_df, "run_id", "left_anti"),
                series_runs_df,
            ),
            self.history,
            lambda key: _read_summary(log, f"loaded/{key}"),
        )

    def _history(self, name: str) -> DataFrame:
        return self.history.table(name).selectExpr("*", "0L AS batch_no")


class WeatherStore:
    """Store for each area's snapshot of readings, plus the quarantined rows and audit row of every loaded run.

    The audit row identifies the batch that contains its run. A load therefore replaces the area's snapshot and the
    run's quarantined rows atomically, and the previous versions stay readable until it commits.
    """

    def __init__(self, log: CommitLog):
        spark, root = log.spark, f"{log.root}/raw"
        self._log = log
        self.reading_batches = BatchTable(
            spark,
            f"{root}/weather_readings",
            "area string, station string, ts_utc timestamp_ntz, temp_c double",
        )
        self.quarantine_batches = BatchTable(
            spark,
            f"{root}/weather_quarantine",
            f"area string, run_id string, file_path string, {REJECTED_READING_SCHEMA}",
        )
        self.audit_batches = BatchTable(
            spark,
            f"{log.root}/{WEATHER_RUNS}",
            """area string, run_id string, file_count bigint, observation_rows bigint, quarantine_rows bigint,
               station_count bigint, first_ts_utc timestamp_ntz, last_ts_utc timestamp_ntz, manifest_json string,
               fingerprint bigint""",
        )

    def batches(self) -> list[int]:
        return self._log.batches(WEATHER_RUNS)

    def commit(
        self, readings_df: DataFrame, quarantine_df: DataFrame, audit_df: DataFrame
    ) -> None:
        """Write new snapshots for a set of areas in a single transaction."""
        with self._log.transaction() as batch_no:
            self.reading_batches.write(readings_df, batch_no)
            self.quarantine_batches.write(quarantine_df, batch_no)
            self.audit_batches.write(audit_df, batch_no)
            self._log.add_batch(WEATHER_RUNS, batch_no)

    def snapshots(self) -> DataFrame:
        """Return the audit row of each area's latest load."""
        return self._latest(self.audit_batches, ["area"])

    def readings(self) -> DataFrame:
        """Return the valid readings from each area's latest load."""
        return self._latest(self.reading_batches, ["area"])

    def quarantine(self) -> DataFrame:
        """Return the rejected readings from each run's latest load."""
        return self._latest(self.quarantine_batches, ["area", "run_id"])

    def audit(self) -> DataFrame:
        """Return the audit row of each run's latest load."""
        return self._latest(self.audit_batches, ["area", "run_id"])

    def _latest(self, table: BatchTable, keys: list[str]) -> DataFrame:
        batches = self.batches()
        latest_df = first_per_key(
            self.audit_batches.read(batches).select(*keys, "batch_no"),
            keys,
            "batch_no DESC",
        )
        return (
            table.read(batches)
            .join(latest_df, [*keys, "batch_no"], "left_semi")
            .drop("batch_no")
        )
