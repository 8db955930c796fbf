"""Parquet tables written in atomic batches, for jobs that must recover from an interruption at any point."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from gridcrest.frames import first_per_key
from gridcrest.functions.literals import literals
from gridcrest.sources import filesystem
from gridcrest.sources.tables import empty_table

# A table is compacted once reading it requires more delta batches than this.
MAX_DELTA_BATCHES = 8

_COMPACTED_MARKER = "_COMPACTED"


def list_marked_batches(
    spark: SparkSession, path: str, marker: str = filesystem.SUCCESS_MARKER
) -> list[int]:
    """Return the numbers of a table's batches that have the given marker file, in ascending order."""
    return sorted(
        int(folder.removeprefix("batch_no="))
        for folder in filesystem.list_marked_folders(spark, path, marker)
    )


def find_next_free_number(is_taken: Callable[[int], bool], after: int = 0) -> int:
    """Find the first unused number above ``after``, assuming sequential allocation. Binary search avoids a full listing."""
    offset = 1
    while is_taken(after + offset):
        offset *= 2
    return bisect_left(
        range(after + offset),
        True,
        after + offset // 2 + 1,
        key=lambda number: not is_taken(number),
    )


def differences(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change set that turns ``stored_df`` into ``incoming_df``. Both must have one row per key.

    Each change has the key, the new values, a ``change_type`` of insert, update or delete, and the ``old`` values.
    """
    values_expr = f"struct({', '.join(column for column in stored_df.columns if column not in keys)})"
    old_df = stored_df.selectExpr(*keys, f"{values_expr} AS old")
    new_df = incoming_df.selectExpr(*keys, f"{values_expr} AS new")
    return (
        old_df.join(new_df, list(keys), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *keys,
            "new.*",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            "old",
        )
    )


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by ``batch_no``. A batch is committed only once Spark has written its success marker."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return list_marked_batches(self.spark, self.path)

    def next_batch(self) -> int:
        """Return the first uncommitted batch number, counting from 1. Writing it overwrites any partial output."""
        return find_next_free_number(self.is_marked)

    def is_marked(self, batch_no: int, marker: str = filesystem.SUCCESS_MARKER) -> bool:
        return filesystem.exists(self.spark, f"{self._folder(batch_no)}/{marker}")

    def mark(self, batch_no: int, marker: str) -> None:
        filesystem.touch(self.spark, f"{self._folder(batch_no)}/{marker}")

    def write(self, df: DataFrame, batch_no: int) -> None:
        columns = StructType.fromDDL(self.schema).names
        writer = df.selectExpr(*columns).write.partitionBy(*self.partition_by)
        writer.mode("overwrite").parquet(self._folder(batch_no))

    def append_once(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch idempotently, skipping it if already committed, as when a restarted stream replays it."""
        if not self.is_marked(batch_no):
            self.write(df, batch_no)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed ones, including the ``batch_no`` column."""
        schema = f"{self.schema}, batch_no bigint"
        folders = [
            self._folder(batch_no)
            for batch_no in (self.batches() if batches is None else batches)
        ]
        if not folders:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/batch_no={batch_no}"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as delta batches; reads return each key's latest change.

    Updates are atomic and write only the changed rows. ``shard`` is a low-cardinality integer expression, such as a
    month, that is constant for each key. Batches are partitioned by it, so lookups prune the shards they do not need.
    The table is compacted every few batches so that reads do not slow down over time. It supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        shard: str,
    ):
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._shard = f"int(coalesce({shard}, 0)) AS shard"
        self._changes = BatchTable(
            spark, path, f"{schema}, deleted boolean, shard int", ("shard",)
        )

    def read(self, scope_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those that match a row of ``scope_df`` on all of its columns.

        The scope columns must be constant for each key, and must include those that the shard is computed from.
        """
        batches = self._live_batches()
        changes_df = self._changes.read(batches)
        if batches and scope_df is not None:
            shards = [
                row.shard
                for row in scope_df.selectExpr(self._shard).distinct().collect()
            ]
            lookup_df = scope_df.selectExpr(
                *(f"{column} AS wanted_{column}" for column in scope_df.columns)
            )
            join_condition = expr(
                " AND ".join(
                    f"{column} <=> wanted_{column}" for column in scope_df.columns
                )
            )
            changes_df = changes_df.filter(
                f"shard IN ({literals(shards or [None])})"
            ).join(lookup_df, join_condition, "left_semi")
        return (
            first_per_key(changes_df, self.keys, "batch_no DESC")
            .filter("NOT deleted")
            .selectExpr(*self.columns)
        )

    def next_batch(self) -> int:
        """Return the batch number of the next write, which is 1 if the table has never been written."""
        return self._changes.next_batch()

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing stored rows with the same key."""
        self._change(df, deleted="false")

    def differences(self, scope_df: DataFrame, df: DataFrame) -> DataFrame:
        """Return the change set that would make the table equal ``df`` within the scope."""
        return differences(self.read(scope_df), df, self.keys)

    def apply(self, changes_df: DataFrame) -> None:
        self._change(changes_df, deleted="change_type = 'delete'")

    def merge(self, scope_df: DataFrame, df: DataFrame) -> None:
        """Insert, update and delete rows so that the table equals ``df`` within the scope."""
        self.apply(self.differences(scope_df, df))

    def compact(self) -> None:
        """Write the current rows as one snapshot batch from which reads start. Earlier batches may then be archived."""
        self._changes.mark(
            self._append(self.read(), deleted="false"), _COMPACTED_MARKER
        )

    def _live_batches(self) -> range:
        end = self.next_batch()
        return range(
            next(
                (
                    n
                    for n in range(end - 1, 1, -1)
                    if self._changes.is_marked(n, _COMPACTED_MARKER)
                ),
                1,
            ),
            end,
        )

    def _change(self, df: DataFrame, deleted: str) -> None:
        self._append(df, deleted)
        if len(self._live_batches()) > 1 + MAX_DELTA_BATCHES:
            self.compact()

    def _append(self, df: DataFrame, deleted: str) -> int:
        batch_no = self._changes.next_batch()
        changes_df = df.selectExpr(*self.columns, f"{deleted} AS deleted", self._shard)
        self._changes.write(changes_df.hint("rebalance", "shard"), batch_no)
        return batch_no
