"""Versioned tables with atomic multi-table commits. Rows are written to new folders and published by one marker."""

import json
import random
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gridcrest.frames import first_per_key, semi_join_keys, anti_join_keys
from gridcrest.functions.calendar import partition_column_exprs
from gridcrest.session import releasing_shuffles, get_parallelism
from gridcrest.sources import filesystem
from gridcrest.sources.batches import MAX_DELTA_BATCHES, find_next_free_number
from gridcrest.sources.buckets import read_buckets, write_buckets
from gridcrest.sources.tables import empty_table

_STARTED_MARKER = "_STARTED"
_TABLES_FILE = "tables.json"
_POLL_INTERVAL_SECONDS = 0.5

# Enable Parquet delta encoding, which stores consecutive hourly timestamps very compactly.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#ts_utc": "false",
    "parquet.enable.dictionary#ts_local": "false",
}


class WriteConflictError(RuntimeError):
    """Raised when a concurrent job has modified a table that this transaction writes to. Nothing is committed."""


class CommitLog:
    """Transaction log for the tables under a root. Commit numbers are never reused, so aborted writes stay invisible.

    Each commit has a small manifest with one entry per table, listing the table's data folders. A reader opens a single
    file regardless of the log's length, and can keep reading that snapshot while later commits are made.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._number, self._entries = 0, {}
        self._is_fixed = self.is_writing = False

    def at(self, commit_no: int | None = None) -> Self:
        """Return a read-only snapshot of the log, pinned to the given commit or, by default, to its current state."""
        self._follow()
        snapshot = copy(self)
        snapshot._is_fixed, snapshot.is_writing = True, False
        if commit_no is not None and not snapshot._open(commit_no):
            raise ValueError(f"{self.root} has no commit {commit_no}.")
        return snapshot

    def number(self) -> int:
        """Return the number of the commit being read or written, or 0 before the first commit."""
        self._follow()
        return self._number

    def entries(self) -> dict[str, dict]:
        self._follow()
        return self._entries

    def entry(self, table: str) -> dict:
        return self.entries().get(table, {})

    def revision(self, table: str) -> int:
        """Return the number of times a table has been overwritten or modified."""
        return self.entry(table).get("revision", 0)

    def record(self, table: str, **metadata) -> None:
        """Merge metadata into a table's manifest entry."""
        with self.transaction():
            self._entries = self._entries | {table: self.entry(table) | metadata}

    def batches(self, table: str) -> list[int]:
        """Return the batch numbers of an append-only table in ascending order."""
        return self.entry(table).get("batches", [])

    def add_batch(self, table: str, batch_no: int) -> None:
        self.record(
            table,
            batches=[*self.batches(table), batch_no],
            revision=self.revision(table) + 1,
        )

    @contextmanager
    def transaction(self) -> Iterator[int]:
        """Yield the number to write under and commit if the block succeeds. Nested blocks share one transaction."""
        if self._is_fixed:
            raise RuntimeError(
                f"Commit {self._number} of {self.root} can only be read."
            )
        if self.is_writing:
            yield self._number
            return
        base = self.at()
        self._number, self.is_writing = self._claim(), True
        try:
            yield self._number
            self._commit(base)
        except BaseException:
            self._number, self._entries = base._number, base._entries
            raise
        finally:
            self.is_writing = False

    def _claim(self) -> int:
        commit_no = self._next_number()
        while not filesystem.touch(self.spark, self._file(commit_no, _STARTED_MARKER)):
            commit_no += 1
        return commit_no

    def _commit(self, base: Self) -> None:
        """Commit the entries that differ from the base snapshot, rebasing onto concurrent commits to other tables.

        Earlier transactions that are still open are fenced off, so they cannot commit out of order after this one. A
        fenced job retries under a new number, using exponential backoff with jitter to avoid livelock.
        """
        updates = {
            table: entry
            for table, entry in self._entries.items()
            if entry != base.entry(table)
        }
        for attempt in count():
            if self._has(self._number + 1, _STARTED_MARKER):
                self._number = self._claim()
            earlier_commits = range(self._number - 1, base._number, -1)
            latest = base.at(
                next(
                    (
                        commit_no
                        for commit_no in earlier_commits
                        if not self._bar(commit_no)
                    ),
                    None,
                )
            )
            if conflicts := [
                table for table in updates if latest.entry(table) != base.entry(table)
            ]:
                raise WriteConflictError(
                    f"Another job has changed {', '.join(conflicts)} in {self.root}."
                )
            self._entries = latest.entries() | updates
            filesystem.write_text(
                self.spark,
                self._file(self._number, _TABLES_FILE),
                json.dumps(self._entries),
            )
            if filesystem.touch(
                self.spark, self._file(self._number, filesystem.SUCCESS_MARKER)
            ):
                return
            time.sleep(random.uniform(0, _POLL_INTERVAL_SECONDS * 2 ** min(attempt, 6)))

    def _bar(self, commit_no: int) -> bool:
        return filesystem.block_marker(
            self.spark, self._file(commit_no, filesystem.SUCCESS_MARKER)
        )

    def _file(self, commit_no: int, name: str) -> str:
        return f"{self.root}/commits/batch_no={commit_no}/{name}"

    def _has(self, commit_no: int, marker: str = filesystem.SUCCESS_MARKER) -> bool:
        return filesystem.is_file(self.spark, self._file(commit_no, marker))

    def _next_number(self) -> int:
        return find_next_free_number(
            lambda commit_no: self._has(commit_no, _STARTED_MARKER), after=self._number
        )

    def _last_committed(self, before: int) -> int:
        return next(
            filter(self._has, range(before - 1, self._number, -1)), self._number
        )

    def _open(self, commit_no: int) -> bool:
        if is_committed := self._has(commit_no):
            self._entries = json.loads(
                filesystem.read_text(self.spark, self._file(commit_no, _TABLES_FILE))
            )
            self._number = commit_no
        return is_committed

    def _follow(self) -> None:
        if not (self._is_fixed or self.is_writing):
            if (
                latest_commit_no := self._last_committed(self._next_number())
            ) > self._number:
                self._open(latest_commit_no)


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table: the latest full version plus a few subsequent change batches, merged by ``key``.

    If ``dated_by`` is set, versions are partitioned by ``summer`` and files are sorted by ``year``, then ``order``.
    Parquet statistics then let readers skip other years, without every task writing a small file per year. If
    ``bucketed_by`` also names a key column, the table instead has one file per bucket, sorted by all of these columns.
    Input that already has ``summer`` and ``year`` columns is written in its existing order, in one pass per partition.
    Statistics cost two comparisons per value, so they are disabled for the ``unsearched`` columns, which are never used
    for data skipping.
    """

    log: CommitLog
    name: str
    key: Sequence[str] = ()
    dated_by: str | None = None
    order: Sequence[str] = ()
    bucketed_by: str | None = None
    unsearched: Sequence[str] = ()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with a new version and return it, read back from storage."""
        with self.log.transaction(), releasing_shuffles(self.log.spark):
            self.log.record(
                self.name, revision=self.log.revision(self.name) + 1, changes=[]
            )
            self._write_version(df)
            return self.read()

    def apply(self, changes_df: DataFrame) -> DataFrame:
        """Write a change batch produced by ``batches.differences`` and return it, read back from storage.

        Every few batches, the table is also compacted into a full version so that reads do not slow down over time.
        """
        with self.log.transaction(), releasing_shuffles(self.log.spark):
            entry = self.log.entry(self.name)
            self.log.record(self.name, revision=entry["revision"] + 1)
            folder = f"changes/{self._new_folder()}"
            changes_df.selectExpr(
                "*", f"{entry['revision'] + 1} AS revision"
            ).write.parquet(self._path(folder))
            self.log.record(
                self.name, changes=[*entry["changes"][-2 * MAX_DELTA_BATCHES :], folder]
            )
            if entry["revision"] - entry["version_revision"] >= MAX_DELTA_BATCHES:
                self._write_version(self.read())
        return self.log.spark.read.schema(changes_df.schema).parquet(self._path(folder))

    def read(
        self, date_filter: str = "true", matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows. If ``dated_by`` is set, apply ``date_filter``, a predicate on ``summer`` and ``year``.

        If ``matching`` is given, the result is semi-joined with it on all of its columns. The join runs before changes
        are merged, so the rest of the table is neither sorted nor shuffled.
        """

        def filter_matching(df: DataFrame) -> DataFrame:
            return df if matching is None else semi_join_keys(df, matching)

        entry = self.log.entry(self.name)
        base_df = filter_matching(
            self._scan(entry).filter(date_filter).drop("summer", "year")
            if self.dated_by
            else self._scan(entry)
        )
        if entry["revision"] == entry["version_revision"]:
            return base_df
        changes_df = self._changes(entry, entry["version_revision"])
        changes_df = (
            self._dated(changes_df).filter(date_filter) if self.dated_by else changes_df
        )
        if matching is None:
            return self._amended(entry, base_df, changes_df)
        upserts_df = self._newest(changes_df, base_df).join(
            matching, matching.columns, "left_semi"
        )
        return (
            base_df.join(changes_df, list(self.key), "left_anti")
            .select(base_df.columns)
            .unionByName(upserts_df)
        )

    def changes_since(self, revision: int) -> DataFrame | None:
        """Return all changes after a revision, or None if they have expired or the table has since been overwritten."""
        entry = self.log.entry(self.name)
        return (
            self._changes(entry, revision)
            if entry["revision"] - revision <= len(entry["changes"])
            else None
        )

    def _path(self, folder: str) -> str:
        return f"{self.log.root}/{self.name}/{folder}"

    def _new_folder(self) -> str:
        return f"batch_no={self.log.number()}.{self.log.revision(self.name)}"

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", *partition_column_exprs(self.dated_by))

    def _write_version(self, df: DataFrame) -> None:
        folder = self._new_folder()
        sort_cols = ("summer", "year", *self.order)
        write_options = {
            f"parquet.column.statistics.enabled#{column}": "false"
            for column in self.unsearched
        }
        if self.dated_by == "ts_utc":
            write_options |= _DELTA_ENCODING_OPTIONS | {
                "parquet.size.statistics.enabled": "false"
            }
        if self.dated_by and not self.bucketed_by and "summer" in df.columns:
            for summer in (0, 1):
                partition_df = df.filter(f"summer = {summer}").drop("summer")
                partition_df.write.options(**write_options).parquet(
                    self._path(f"{folder}/summer={summer}")
                )
            df = df.drop("summer", "year")
        elif self.bucketed_by:
            n_buckets = get_parallelism(self.log.spark)
            write_buckets(
                self._dated(df),
                self._path(folder),
                self.bucketed_by,
                n_buckets,
                sort_cols,
                **write_options,
            )
            self.log.record(self.name, n_buckets=n_buckets)
        elif self.dated_by:
            sorted_df = self._dated(df).sortWithinPartitions(*sort_cols)
            sorted_df.write.options(**write_options).partitionBy("summer").parquet(
                self._path(folder)
            )
        else:
            df.write.parquet(self._path(folder))
        schema = df.schema.toNullable().toDDL()
        self.log.record(
            self.name,
            version=folder,
            version_revision=self.log.revision(self.name),
            schema=schema,
        )

    def _scan(self, entry: dict) -> DataFrame:
        folder = self._path(entry["version"])
        schema = entry["schema"]
        schema = f"{schema}, year int, summer int" if self.dated_by else schema
        if self.bucketed_by:
            return read_buckets(
                self.log.spark, folder, schema, self.bucketed_by, entry["n_buckets"]
            )
        return self.log.spark.read.schema(schema).parquet(folder)

    def _changes(self, entry: dict, after_revision: int) -> DataFrame:
        spark = self.log.spark
        schema = f"{entry['schema']}, change_type string, revision int"
        if after_revision == entry["revision"]:
            return empty_table(spark, schema)
        return spark.read.schema(schema).parquet(
            *map(self._path, entry["changes"][after_revision - entry["revision"] :])
        )

    def _amended(
        self, entry: dict, base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        if self.bucketed_by:
            # Repartition the changes to match the table's bucketing, so that the base rows are never shuffled.
            # Spark preserves this union's partitioning only if the catalog table is not the first input.
            bucketed_changes_df = changes_df.select(
                *base_df.columns, "change_type", "revision"
            ).repartition(entry["n_buckets"], self.bucketed_by)
            return self._newest(
                bucketed_changes_df.union(
                    base_df.selectExpr("*", "'insert' AS change_type", "0 AS revision")
                ),
                base_df,
            )
        return anti_join_keys(base_df, changes_df.select(*self.key)).union(
            self._newest(changes_df, base_df)
        )

    def _newest(self, changes_df: DataFrame, base_df: DataFrame) -> DataFrame:
        return (
            first_per_key(changes_df, self.key, "revision DESC")
            .filter("change_type != 'delete'")
            .select(base_df.columns)
        )
