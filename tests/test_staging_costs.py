"""Tests that load staging minimizes shuffles, scans and storage without changing its results."""

import re

import pyarrow.parquet as pq
import pytest

from gridcrest.jobs import staging
from gridcrest.operators import load
from gridcrest.plans.dataset import Dataset
from gridcrest.sources.landing import LandingFolder
from gridcrest.sources.warehouse import (
    LOAD_HOURLY,
    LOAD_QUARANTINE,
    LOAD_READINGS,
    Warehouse,
)
from tests.builders import (
    make_edge_case_tables,
    raw_row,
    make_run_row,
    write_files,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
    collect_tuples,
)

NOON, ONE = "2023-07-01T12", "2023-07-01T13"


@pytest.fixture
def large(spark):
    """Yield the Spark session with automatic broadcast joins disabled to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


def get_packed_shuffle_keys(df) -> list[str]:
    """Return the partitioning keys of each shuffle of packed readings, in reverse execution order."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        nodes = [df.select("*")._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    shuffles = [
        node
        for node in nodes
        if node.nodeName() == "Exchange" and "values_mw" in node.schema().toDDL()
    ]
    return [
        re.sub(r"#\d+L?|^\w+\(|, \d+\)$", "", shuffle.outputPartitioning().toString())
        for shuffle in shuffles
    ]


@pytest.mark.parametrize(
    "most_rows, keys",
    [
        (10**6, ["respondent"]),
        (
            10,
            [
                "respondent",
                "respondent, series_type, period_text, hours",
                "run_id, _salt",
            ],
        ),
    ],
)
def test_packed_days_are_shuffled_once_unless_respondent_is_skewed(
    large, data_dir, tmp_path, monkeypatch, most_rows, keys
):
    original_resolving = staging.resolving
    shuffle_keys = []
    monkeypatch.setattr(load, "MOST_UNREDUCED_ROWS", most_rows)
    monkeypatch.setattr(
        staging,
        "resolving",
        lambda df: shuffle_keys.extend(get_packed_shuffle_keys(df))
        or original_resolving(df),
    )
    warehouse = Warehouse(large, str(tmp_path), data_dir)
    staging.rebuild_load_staging(warehouse)
    assert [key.replace("batch_no, ", "") for key in shuffle_keys] == keys
    for table in (LOAD_READINGS, LOAD_QUARANTINE, LOAD_HOURLY):
        stored_df = warehouse.read(table).drop(*staging.UNPATCHED_DEFAULTS)
        assert_same_rows(
            collect_dicts(stored_df),
            run_sql(data_dir, table.replace("staging/", "stage_")),
        )


def test_history_run_counts_parse_each_period_once(spark, tmp_path):
    suffixes = ["", "0", "00", "01", "00,01", ",", "23", "24", "é", "é0"]
    periods = [
        day + suffix
        for day in ("2023-07-01T", "2023-07-02T", "2023-07-0é", "")
        for suffix in suffixes
    ]
    history_dir = write_tables(
        tmp_path,
        load_landed=[raw_row("r1", period, "1") for period in [*periods, None]] * 3,
    )
    counts_df = Warehouse(
        spark, str(tmp_path / "warehouse"), history_dir
    ).history.run_counts()
    assert collect_tuples(counts_df) == [("r1", "R1", 41, 123)]
    assert (
        counts_df._jdf.queryExecution().optimizedPlan().toString().count("substr(") == 2
    )


def test_lineage_columns_omit_parquet_statistics_but_remain_filterable(spark, tmp_path):
    raw_rows = [raw_row("r1", NOON, "50000"), raw_row("r2", ONE, "51000")]
    history_dir = write_tables(
        tmp_path / "history",
        load_landed=raw_rows,
        load_runs=[make_run_row("r1"), make_run_row("r2")],
    )
    warehouse = Warehouse(spark, str(tmp_path), history_dir)
    staging.rebuild_load_staging(warehouse)
    [footer] = [
        meta
        for meta in map(pq.read_metadata, (tmp_path / LOAD_READINGS).rglob("*.parquet"))
        if meta.num_rows
    ]
    has_stats = {
        chunk["path_in_schema"]: chunk["is_stats_set"]
        for chunk in footer.row_group(0).to_dict()["columns"]
    }
    assert (
        has_stats["year"] and has_stats["respondent"] and not has_stats["source_file"]
    )
    assert collect_tuples(
        warehouse.read(LOAD_READINGS).filter("source_run_id = 'r2'"), "value_mw"
    ) == [(51000,)]


def test_upsert_reads_readings_table_once_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    values = ["50000", None, "60000", "junk", "70000"]
    periods = [f"2023-07-01T{hour}" for hour in range(12, 24)]
    raw_rows = [
        raw_row(run_id, period, values[(hour * stride + series_index) % 5], series)
        for stride, run_id in enumerate(("r1", "r2"), 1)
        for hour, period in enumerate(periods)
        for series_index, series in enumerate(("D", "DF", "NG", "XS")[: 1 + hour % 4])
    ]
    history_dir = write_tables(
        tmp_path / "history",
        load_landed=raw_rows,
        load_runs=[make_run_row("r1"), make_run_row("r2")],
    )
    warehouse = Warehouse(spark, str(tmp_path), history_dir)
    raw = warehouse.load.read()
    original_read = warehouse.read
    tables_read = []
    staging.rebuild_load_staging(warehouse, raw.runs.filter("run_id = 'r1'"))
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda table, *args: tables_read.append(table) or original_read(table, *args),
    )
    *_, changes_df = staging.upsert_readings(
        warehouse, load.validate_readings(raw.rows.filter("run_id = 'r2'"))
    )
    assert tables_read.count(LOAD_READINGS) == 1
    assert set(collect_tuples(changes_df, "change_type")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert_same_rows(
        collect_dicts(original_read(LOAD_HOURLY)),
        run_sql(history_dir, "stage_load_hourly"),
    )


def test_daily_mart_shuffles_packed_readings_once(large, data_dir):
    daily_df = Dataset(large, data_dir).daily()
    assert get_packed_shuffle_keys(daily_df) == ["respondent"]
    assert_same_rows(collect_dicts(daily_df), run_sql(data_dir, "daily_mart"))
