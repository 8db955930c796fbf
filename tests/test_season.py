"""Tests for finalizing a summer, predicting the next with persisted models, and system-wide coincident peaks."""

from datetime import date

import pytest
from gridcrest.operators import coincidence
from gridcrest.plans.dataset import Dataset
from tests.builders import write_tables
from tests.support import assert_close, at, make_df, collect_dicts, collect_tuples


def test_system_peak_ties_are_independent_of_summation_order(spark):
    demands = [20000.1, 20000.2, 90000.3]
    rows = [("quiet", 2023, date(2023, 7, 9), at("2023-07-09T20"), 30000.0)]
    for day in range(1, 7):
        for hour in (20, 21):
            timestamp, rotated = (
                at(f"2023-07-0{day}T{hour}"),
                (demands * 2)[(day + hour) % 3 :],
            )
            rows += [
                (respondent, 2023, timestamp.date(), timestamp, mw)
                for respondent, mw in zip("ABC", rotated)
            ]
    schema = "respondent string, summer_year int, date_local date, ts_utc timestamp_ntz, demand_mw double"
    shares = collect_dicts(
        coincidence.compute_peak_shares(make_df(spark, schema, rows), date(2023, 9, 30))
    )
    assert all(
        row["peak_hours"] == [at(f"2023-07-0{day}T20") for day in range(1, 7)]
        for row in shares
    )
    assert_close(
        collect_tuples(
            shares, "respondent", "is_complete_summer", "reported_hours", "share"
        ),
        [
            *((respondent, False, 6, 1 / 3) for respondent in "ABC"),
            ("quiet", False, 0, 0.0),
        ],
    )
