"""Tests for the warehouse lifecycle: failed writes, query visibility, reruns and merges."""

import re
from datetime import date

import pytest
from gridcrest.plans.catalog import QUERIES
from gridcrest.plans.dataset import Dataset, Options
from gridcrest.sources import versions
from gridcrest.sources.csv_feeds import Feed
from gridcrest.sources.warehouse import Warehouse
from tests.builders import raw_row, make_run_row, write_files, write_tables
from tests.support import at, collect_tuples

NOON = "2023-07-01T16"
ONE = "2023-07-01T17"
NEXT_DAY = "2023-07-02T16"


@pytest.fixture
def data(spark, tmp_path):
    """Return a dataset with one valid and two rejected hours, with bulk demand for the first rejected hour."""
    data_dir = write_tables(
        tmp_path / "data",
        load_landed=[
            raw_row("r1", NOON, "50000"),
            raw_row("r1", ONE, None),
            raw_row("r1", NEXT_DAY, "0"),
        ],
        load_runs=[make_run_row("r1")],
        bulk_demand=[("R1", at(ONE), 61000.0, "h2.csv", at("2024-01-01"))],
    )
    return Dataset(spark, data_dir, Options(output_dir=str(tmp_path / "warehouse")))


def run(dataset, query_name):
    return QUERIES[query_name](dataset.spark, dataset.data_dir, dataset.options)


def read_table_contents(warehouse, table_names):
    return [
        collect_tuples(Warehouse(warehouse.spark, warehouse.root).read(name))
        for name in table_names
    ]


def test_failed_write_preserves_previous_table_and_feed(spark, data):
    warehouse = data.warehouse
    feed = Feed("numbers", "id bigint")
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('failed on purpose'), id) AS id"
    )
    for write, target in [
        (warehouse.replace, "marts/numbers"),
        (warehouse.publish, feed),
    ]:
        write(target, spark.range(2))
        with pytest.raises(Exception, match="failed on purpose"):
            write(target, failing_df)
    assert collect_tuples(warehouse.read("marts/numbers")) == [(0,), (1,)]
    assert collect_tuples(feed.read(spark, warehouse.feed_folder(feed))) == [(0,), (1,)]
