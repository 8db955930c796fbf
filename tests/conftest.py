import os
from collections.abc import Callable
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from gridcrest.plans.catalog import QUERIES
from gridcrest.session import build_local_session
from tests.support import make_query_lookup, run_sql

QueryLookup = Callable[[str], list[dict]]


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to run the named queries on",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with a half-hour offset and DST. Results must not depend on the zone."""
    session = build_local_session(
        8, {"spark.sql.session.timeZone": "Australia/Adelaide"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")
    )


@pytest.fixture(scope="session")
def query(request, spark, sample_dir) -> QueryLookup:
    """Return a cached lookup that runs a named query on the sample tables."""
    return make_query_lookup(request, spark, sample_dir, QUERIES)


@pytest.fixture(scope="session")
def sql(sample_dir) -> QueryLookup:
    """Return a cached lookup that runs a named SQL definition on the sample tables."""
    return cache(lambda name: run_sql(sample_dir, name))


@pytest.fixture(scope="session")
def table(sample_dir) -> QueryLookup:
    """Return a cached lookup that reads the rows of a sample table."""
    return cache(lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist())
