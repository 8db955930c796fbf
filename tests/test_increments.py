"""Tests that an increment too large to broadcast shuffles only the affected days, not the whole table."""

import pytest

from gridcrest import frames
from gridcrest.sources.warehouse import HOURLY_MART, Warehouse
from tests.support import at, make_df, get_max_shuffle_rows, settings, collect_tuples


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_reading_merged_table_shuffles_only_affected_days(spark, tmp_path):
    hourly_df = spark.range(24 * 200).selectExpr(
        "'R1' AS respondent",
        "TIMESTAMP_NTZ'2023-01-01 00:00:00' + CAST(id AS INTERVAL HOUR) AS ts_utc",
        "id AS mw",
    )
    warehouse = Warehouse(spark, str(tmp_path))
    keys_df = hourly_df.filter("mw BETWEEN 30 AND 59").drop("mw")
    warehouse.replace(HOURLY_MART, hourly_df)
    matched_df = warehouse.read(HOURLY_MART, matching=keys_df)
    assert get_max_shuffle_rows(matched_df) == 48

    warehouse.merge(
        HOURLY_MART,
        matched_df,
        matched_df.filter("mw < 50").selectExpr("* EXCEPT (mw)", "-mw AS mw"),
    )
    merged_df = warehouse.read(HOURLY_MART)
    updated_values = range(-49, -29)
    assert get_max_shuffle_rows(merged_df) == 48
    assert collect_tuples(merged_df, "mw") == [
        (mw,) for mw in (*updated_values, *range(30), *range(60, 24 * 200))
    ]
    assert collect_tuples(warehouse.read(HOURLY_MART, matching=keys_df), "mw") == [
        (mw,) for mw in updated_values
    ]


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_key_joins_match_native_joins_with_hash_collisions_nulls_duplicates_and_wider_types(
    spark, monkeypatch, words
):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", words)
    rows = [
        (f"R{n % 7}", at(f"2023-07-{1 + n % 30:02}T{n % 24:02}"), n) for n in range(300)
    ]
    rows += [(None, rows[0][1], 0), ("R0", None, 0), rows[0]]
    df = make_df(spark, "respondent string, ts_utc timestamp_ntz, n int", rows)
    keys_df = make_df(
        spark,
        "respondent string, ts_utc timestamp_ntz, n bigint",
        rows[::4] + rows[-3:],
    )
    assert collect_tuples(frames.semi_join_keys(df, keys_df)) == collect_tuples(
        df.join(keys_df, keys_df.columns, "left_semi")
    )
    assert collect_tuples(frames.anti_join_keys(df, keys_df)) == collect_tuples(
        df.join(keys_df, keys_df.columns, "left_anti")
    )
