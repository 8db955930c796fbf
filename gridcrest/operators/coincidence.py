"""System-wide coincident peak hours and the capacity charge for each region's demand during them."""

from datetime import date

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate, first_per_key
from gridcrest.functions import calendar
from gridcrest.functions.literals import literal
from gridcrest.operators.marts import PEAK_DAYS
from gridcrest.operators.savings import DEFAULT_PRICES, Prices
from gridcrest.session import materialize_with_stats


def select_summer_demand(hourly: DataFrame) -> DataFrame:
    """Select summer hours with non-null demand, keeping only the columns needed to compute peak shares."""
    summer_hours = hourly.filter(
        f"demand_mw IS NOT NULL AND {calendar.in_summer('date_local')}"
    )
    return summer_hours.selectExpr(
        "respondent",
        "year(date_local) AS summer_year",
        "date_local",
        "ts_utc",
        "demand_mw",
    )


def find_system_peaks(demand: DataFrame, peak_days: int = PEAK_DAYS) -> DataFrame:
    """Return the peak hour of each summer's top days, ranked by ``system_mw``, the total of all reporting respondents.

    Demand is summed as decimals so that totals do not depend on summation order and ties are exact. Ties within a day
    go to the earliest hour, and tied days are all included.
    """
    hourly_totals = group_and_aggregate(
        demand,
        ["summer_year", "date_local", "ts_utc"],
        "sum(CAST(demand_mw AS DECIMAL(24, 12))) AS total",
        "count(*) AS n_respondents",
    )
    ranked_days = first_per_key(
        hourly_totals, ["date_local"], "total DESC, ts_utc"
    ).selectExpr(
        "summer_year",
        "rank() OVER (PARTITION BY summer_year ORDER BY total DESC) AS peak_rank",
        "date_local",
        "ts_utc",
        "double(total) AS system_mw",
        "n_respondents",
    )
    return ranked_days.filter(f"peak_rank <= {peak_days}")


def compute_peak_shares(
    demand: DataFrame, as_of: date, prices: Prices = DEFAULT_PRICES
) -> DataFrame:
    """Compute each respondent's mean demand at a summer's system peaks, its share of the total and its annual charge.

    Peak hours that a respondent did not report count as zero, so each summer's shares sum to one.
    """
    demand = materialize_with_stats(demand)
    # Safe to broadcast: a summer has at most 122 peak hours, regardless of the number of respondents.
    peaks = materialize_with_stats(find_system_peaks(demand))
    system_stats = group_and_aggregate(
        peaks,
        ["summer_year"],
        "sort_array(collect_list(ts_utc)) AS peak_hours",
        "avg(system_mw) AS system_mw",
    )
    respondent_stats = group_and_aggregate(
        demand.join(
            peaks.select("ts_utc", "peak_rank").hint("broadcast"), "ts_utc", "left"
        ),
        ["respondent", "summer_year"],
        "count(peak_rank) AS reported_hours",
        "sum(IF(peak_rank IS NULL, 0, demand_mw)) AS at_peaks_mw",
        "max(demand_mw) AS own_peak_mw",
    )
    contributions = respondent_stats.join(
        system_stats.hint("broadcast"), "summer_year"
    ).selectExpr("*", "at_peaks_mw / size(peak_hours) AS contribution_mw")
    return contributions.selectExpr(
        "respondent",
        "summer_year",
        f"summer_year <= {calendar.last_complete_summer(as_of)} AS is_complete_summer",
        "peak_hours",
        "system_mw",
        "reported_hours",
        "contribution_mw",
        "contribution_mw / system_mw AS share",
        "own_peak_mw",
        f"contribution_mw * {literal(prices.rates['mid'])} * 365 AS capacity_charge",
    )
