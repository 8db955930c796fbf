"""Edge case tests for scalar SQL expressions."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from gridcrest.functions import calendar, parsing
from gridcrest.functions.literals import literal
from gridcrest.functions.measures import bin_floor, sorted_median
from gridcrest.functions.splines import Spline, with_spline_bases
from tests.support import at, make_df, collect_dicts


def evaluate_expression(spark, expression, data_type, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values]).selectExpr(
        f"{expression} AS y"
    )
    return [row["y"] for row in collect_dicts(df)]


def test_literals_round_trip_through_sql(spark):
    values = [
        None,
        True,
        -3,
        0.1,
        1e-300,
        "it's a \\n\n",
        date(2023, 7, 1),
        at("2023-10-01T02:30:00.000001"),
    ]
    [row] = collect_dicts(
        spark.sql(
            "SELECT "
            + ", ".join(f"{literal(value)} AS c{i}" for i, value in enumerate(values))
        )
    )
    assert list(row.values()) == values


def test_parse_number(spark):
    valid = {
        "5": 5,
        " -5.50 ": -5.5,
        "+.5": 0.5,
        "5.": 5,
        "86.066E3": 86066,
        "1e-2": 0.01,
        "007": 7,
    }
    invalid = [None, "", " ", ".", "NaN", "inf", "1e999", "1d", "0x10", "1_000"]
    invalid += ["84,210", "7 1", "9.1e", "５", "5\n", "\t5"]
    assert evaluate_expression(
        spark, parsing.parse_number("x"), "string", valid
    ) == list(valid.values())
    assert evaluate_expression(spark, parsing.parse_number("x"), "string", invalid) == [
        None
    ] * len(invalid)


def test_parse_hour(spark):
    invalid = [
        "2023-02-29T00",
        "2023-07-01T24",
        "2023-7-01T05",
        "2023-07-01 05",
        " 2023-07-01T05",
        "2023-07-01T05\n",
    ]
    parsed = evaluate_expression(
        spark,
        parsing.parse_hour("x"),
        "string",
        ["2024-02-29T23", "2023-10-01T02", *invalid],
    )
    assert parsed == [at("2024-02-29T23"), at("2023-10-01T02")] + [None] * len(invalid)


def test_parse_second(spark):
    inputs = [
        "2023-07-01T19:54:07",
        "2023-07-01T19:54",
        "2023-07-01T23:59:60",
        "2023-07-01T19:54:07Z",
    ]
    assert evaluate_expression(spark, parsing.parse_second("x"), "string", inputs) == [
        at(inputs[0]),
        None,
        None,
        None,
    ]


def test_parse_zoned_time_converts_to_utc_and_nulls_invalid_input(spark):
    inputs = [
        "2026-04-04T16:45:00.999999Z",
        "2026-01-01T03:00:00+05:30",
        "2026-01-01T03:00:00",
        "2026-02-30T00:00:00Z",
    ]
    expected = [at("2026-04-04T16:45:00.999999"), at("2025-12-31T21:30"), None, None]
    assert (
        evaluate_expression(spark, parsing.parse_zoned_time("x"), "string", inputs)
        == expected
    )


def test_parse_zoned_time_accepts_reduced_precision_and_iso_basic_format(spark):
    inputs = ["2026-07-10T06:30Z", "20260710T063000Z", "20260710T0230-0400"]
    inputs += ["2026-07-10T12+05:30", "2026-07-10T07:30:00,0+01"]
    assert (
        evaluate_expression(spark, parsing.parse_zoned_time("x"), "string", inputs)
        == [at("2026-07-10T06:30")] * 5
    )


def test_local_time_matches_zoneinfo_for_full_year(spark):
    hours = [datetime(2023, 1, 1) + timedelta(hours=i) for i in range(8760)]
    expected = [
        hour.replace(tzinfo=UTC)
        .astimezone(ZoneInfo("America/New_York"))
        .replace(tzinfo=None)
        for hour in hours
    ]
    assert (
        evaluate_expression(spark, calendar.local_time("x"), "timestamp_ntz", hours)
        == expected
    )


def test_nearest_hour_rounds_half_up(spark):
    timestamps = map(
        at, ["2023-10-01T02:29:59", "2023-12-31T23:30:00", "1969-12-31T22:10:00"]
    )
    expected = list(map(at, ["2023-10-01T02", "2024-01-01T00", "1969-12-31T22"]))
    assert (
        evaluate_expression(
            spark, calendar.nearest_hour("x"), "timestamp_ntz", timestamps
        )
        == expected
    )


def test_hours_in_local_day_handles_dst_transitions(spark):
    days = [date(2023, 3, 12), date(2023, 3, 13), date(2023, 11, 5)]
    assert evaluate_expression(
        spark, calendar.hours_in_local_day("x"), "date", days
    ) == [23, 24, 25]


def test_last_complete_summer_rolls_over_on_october_first():
    assert [
        calendar.last_complete_summer(day)
        for day in (date(2026, 9, 30), date(2026, 10, 1))
    ] == [2025, 2026]


def test_sorted_median_and_bin_floor(spark):
    assert evaluate_expression(
        spark, sorted_median("x"), "array<bigint>", [[4], [1, 2], [1, 2, 9], []]
    ) == [4, 1.5, 2, None]
    assert evaluate_expression(
        spark, bin_floor("x", 2000), "double", [-0.5, 0.0, 1999.9, 2000.0]
    ) == [-2000, 0, 0, 2000]


def evaluate_spline_basis(spark, spline, positions):
    entries_sql = ", ".join(
        f"struct({index} AS i, {value} AS b)" for index, value in spline.entries()
    )
    df = with_spline_bases(
        make_df(spark, "x double", [(x,) for x in positions]), [spline]
    ).selectExpr(f"array({entries_sql}) AS cells")
    matrix = np.zeros((len(positions), spline.size))
    for row_index, row in enumerate(collect_dicts(df)):
        for entry in row["cells"]:
            matrix[row_index, entry["i"]] += entry["b"]
    return matrix


def test_spline_reproduces_cubics_and_extrapolates_linearly(spark):
    in_range = np.linspace(0, 1, 41)
    out_of_range = np.array([-3.0, -0.5, 1.5, 4.0])
    spline = Spline("s", "x", 8)
    design = evaluate_spline_basis(spark, spline, in_range)
    coefficients = np.linalg.lstsq(design, in_range**3 + in_range)[0]
    assert design.sum(axis=1) == pytest.approx(1)
    assert design @ coefficients == pytest.approx(in_range**3 + in_range, abs=1e-12)
    assert evaluate_spline_basis(
        spark, spline, out_of_range
    ) @ coefficients == pytest.approx([-3, -0.5, 4, 14])


def test_cyclic_spline_basis_is_equal_at_endpoints(spark):
    start, end = evaluate_spline_basis(
        spark, Spline("s", "x", 6, cyclic=True), [0.0, 1.0]
    )
    assert start == pytest.approx(end)
