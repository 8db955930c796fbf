"""Shared test helpers: DataFrame builders, DuckDB queries over the sample tables, and order-insensitive assertions."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from functools import cache

import duckdb
import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridcrest.plans.catalog import QUERIES, build_standalone_sql
from gridcrest.sources.tables import SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(rows: DataFrame | Iterable[dict], *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as sorted tuples."""
    if isinstance(rows, DataFrame):
        rows = collect_dicts(rows.select(*columns) if columns else rows)
    return sort_tuples(tuple(row[column] for column in columns or row) for row in rows)


def sort_tuples(rows: Iterable[tuple]) -> list[tuple]:
    """Sort with nulls first."""
    return sorted(rows, key=_nulls_first_key)


def group_by_key(rows: Iterable[dict], *key_columns: str) -> dict:
    """Group rows by the key columns. The key is a scalar for one column and a tuple for several."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(
            (
                row[key_columns[0]]
                if len(key_columns) == 1
                else tuple(row[column] for column in key_columns)
            ),
            [],
        ).append(row)
    return groups


def make_query_lookup(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    prefetch_names: Iterable[str],
) -> Callable[[str], list[dict]]:
    """Return a cached function that maps a query name to its result rows.

    Small queries are dominated by single-threaded planning, so when most of the suite is running, the queries in
    ``prefetch_names`` are run concurrently up front. A query that fails during prefetch is rerun on lookup, so the
    error surfaces in the test that requests it.
    """
    lookup = cache(lambda name: collect_dicts(QUERIES[name](spark, data_dir)))
    if len(request.session.items) > 100:
        with ThreadPoolExecutor(6) as pool:
            for name in prefetch_names:
                pool.submit(inheritable_thread_target(spark)(lookup), name)
    return lookup


def run_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's SQL definitions in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(build_standalone_sql(query_name))
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _nulls_first_key(values: Iterable) -> list:
    return [(value is not None, 0 if value is None else value) for value in values]


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared within a relative or absolute tolerance."""
    actual, expected = list(actual), list(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])}, expected {list(expected[0])}"
    columns_floats_last = sorted(
        actual[0],
        key=lambda column: any(isinstance(row[column], float) for row in actual),
    )

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: _nulls_first_key(
                row[column] for column in columns_floats_last
            ),
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == expected_row or all(
            values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"{actual_row} != {expected_row}"


def assert_close(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Apply ``assert_same_rows`` to rows given as tuples."""
    assert_same_rows(
        (dict(enumerate(row)) for row in actual),
        (dict(enumerate(row)) for row in expected),
        tolerance,
    )


@contextmanager
def stop_before_writing(table: str) -> Iterator[None]:
    """Inject a failure just before the enclosed job writes to the given Parquet table, and assert that it is raised."""

    def inject_failure(original_write):
        def patched_write(writer, target, *args, **kwargs):
            if table in kwargs.get("path", target):
                raise RuntimeError("stopped on purpose")
            return original_write(writer, target, *args, **kwargs)

        return patched_write

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        for method in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method,
                inject_failure(getattr(DataFrameWriter, method)),
            )
        yield


@contextmanager
def no_jobs(spark: SparkSession) -> Iterator[None]:
    """Assert that the enclosed code only builds plans and triggers no Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "none expected")
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert sc.statusTracker().getJobIdsForGroup(job_group) == []


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        size
        for _, size in collect_tuples(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit even if the block raises."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_max_shuffle_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the largest number of rows written by any single shuffle."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    plan_nodes = [df._jdf.queryExecution().executedPlan()]
    for node in plan_nodes:
        plan_nodes += map(node.children().apply, range(node.children().size()))
    shuffles = [node for node in plan_nodes if node.nodeName() == "Exchange"]
    return max(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )
