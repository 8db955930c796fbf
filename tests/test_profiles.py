"""Tests that samples and sketches stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from gridcrest.operators import profiles
from tests.support import assert_close, group_by_key, collect_tuples


def test_sampling_is_exact_in_size_uniform_and_deterministic(spark):
    hourly_df = spark.range(60_000).selectExpr(
        "IF(id < 100, 'small', 'large') AS respondent",
        "TIMESTAMP_NTZ'2019-01-01 00:00:00' + id * INTERVAL 1 HOUR AS ts_utc",
        "IF(id % 10 = 0, NULL, 20D) AS temp_composite_c",
        "double(NULL) AS demand_mw",
    )
    sample = collect_tuples(profiles.sample_temperature_hours(hourly_df, seed=1))
    assert Counter(row[0] for row in set(sample)) == {"large": 20_000, "small": 90}
    assert sample == collect_tuples(
        profiles.sample_temperature_hours(hourly_df.repartition(7), seed=1)
    )
    assert sample != collect_tuples(
        profiles.sample_temperature_hours(hourly_df, seed=2)
    )

    eligible = collect_tuples(hourly_df.filter("temp_composite_c IS NOT NULL"))
    for date_part in ("year", "month", "hour"):
        sample_counts, eligible_counts = (
            Counter(getattr(row[1], date_part) for row in rows)
            for rows in (sample, eligible)
        )
        assert (
            max(
                abs(sample_counts[value] / len(sample) - n / len(eligible))
                for value, n in eligible_counts.items()
            )
            < 0.02
        )


def test_sampled_hours_are_subset_of_hourly_mart(query, sql):
    columns = ("respondent", "ts_utc", "demand_mw")
    eligible = [
        hour for hour in sql("hourly_mart") if hour["temp_composite_c"] is not None
    ]
    sampled = set(collect_tuples(query("demand_temperature_sample"), *columns))
    assert sampled <= set(collect_tuples(eligible, *columns))
    assert len(sampled) == sum(
        min(len(hours), 20_000)
        for hours in group_by_key(eligible, "respondent").values()
    )


def test_sample_approx_quantiles_are_within_rank_error(query, sql):
    hours = [
        hour | {"year": hour["date_local"].year}
        for hour in sql("hourly_mart")
        if hour["demand_mw"] is not None
    ]
    groups = group_by_key(hours, "respondent", "year")
    estimates = group_by_key(
        query("approx_demand_quantiles"), "respondent", "year_local"
    )
    assert set(estimates) == set(groups)
    for key, rows in estimates.items():
        demand = np.sort([hour["demand_mw"] for hour in groups[key]])
        assert collect_tuples(rows, "pct", "n_hours") == [
            (pct, len(demand)) for pct in (25, 50, 75, 90, 95, 99)
        ]
        for row in rows:
            ranks = np.flatnonzero(demand == row["demand_mw"]) + 1
            assert (
                np.abs(ranks - len(demand) * row["pct"] / 100).min()
                <= 0.001 * len(demand) + 1
            )


def test_sample_approx_distinct_counts_are_within_tolerance(query, table):
    groups = group_by_key(table("load_landed"), "respondent", "series_type")
    assert len(query("approx_landed_profile")) == len(groups)
    for row in query("approx_landed_profile"):
        raw_rows = groups[row["respondent"], row["series_type"]]
        assert row["n_rows"] == len(raw_rows)
        assert row["approx_periods"] == pytest.approx(
            len(group_by_key(raw_rows, "period_text")), rel=0.05
        )
        assert row["approx_runs"] == pytest.approx(
            len(group_by_key(raw_rows, "run_id")), rel=0.05
        )
        assert row["versions_per_period"] == len(raw_rows) / row["approx_periods"]


def test_high_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    raw_df = spark.range(70_000).selectExpr(
        "'R1' AS respondent",
        "'D' AS series_type",
        "string(id) AS period_text",
        "'' AS run_id",
    )
    [baseline], [with_duplicates] = (
        collect_tuples(
            profiles.approx_landed_profile(df), "approx_periods", "approx_runs"
        )
        for df in (raw_df.coalesce(1), raw_df.union(raw_df).repartition(5))
    )
    assert baseline == with_duplicates == (pytest.approx(70_000, rel=0.05), 1)


def test_sample_demand_summary_matches_numpy(query, sql):
    expected = []
    for respondent, hours in group_by_key(sql("hourly_mart"), "respondent").items():
        demand = [hour["demand_mw"] for hour in hours if hour["demand_mw"] is not None]
        minimum, q1, median, q3, maximum = (
            np.percentile(demand, range(0, 101, 25)) if demand else [None] * 5
        )
        mean = np.mean(demand) if demand else None
        expected.append(
            (
                respondent,
                len(hours),
                len(hours) - len(demand),
                minimum,
                q1,
                median,
                mean,
                q3,
                maximum,
            )
        )
    assert_close(collect_tuples(query("demand_summary")), expected)
