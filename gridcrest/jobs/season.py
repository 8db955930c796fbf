"""Close a completed summer, and predict the next summer's peak days with the models saved at that close."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from gridcrest.functions import calendar
from gridcrest.jobs.build import read_summer_days
from gridcrest.operators import classifier, rules, savings, season, tails
from gridcrest.session import materialize, materialize_with_stats
from gridcrest.sources.warehouse import LABEL_MART, Warehouse

# Paths of the tables written when a summer is closed. Closing the same summer again overwrites them.
FLOORS_MODEL_PATH = "models/{}/floors".format
CLASSIFIERS_MODEL_PATH = "models/{}/classifiers".format
TAILS_MODEL_PATH = "models/{}/tails".format
SETTLEMENTS_REPORT_PATH = "reports/{}/settlements".format
CLOSING_REPORT_PATH = "reports/{}/closing".format


class SummerNotEndedError(ValueError):
    """Raised when trying to close a summer that has not ended."""


def require_summer_ended(summer: int, as_of: date) -> None:
    if summer > calendar.last_complete_summer(as_of):
        raise SummerNotEndedError(f"The summer of {summer} has not ended on {as_of}.")


def close_summer(
    warehouse: Warehouse,
    sites_df: DataFrame,
    summer: int,
    as_of: date,
    prices: savings.Prices = savings.DEFAULT_PRICES,
) -> DataFrame:
    """Finalise a summer's labels, settle each site's savings, and refit the models on all summers through that one.

    The summer's alarms use only models fitted on earlier summers, as they would have live. The report shows alarm
    performance per respondent, with the forecast floor and the ten-summer return level before and after the refit.
    Later summers are ignored, and labels, settlements and models are committed atomically.
    """
    require_summer_ended(summer, as_of)
    with warehouse.transaction():
        days_df = materialize(
            read_summer_days(warehouse).filter(f"summer_year <= {summer}")
        )
        pre_close_df = season.mark_complete_through(days_df, summer - 1)
        post_close_df = season.mark_complete_through(days_df, summer)
        performance_df = materialize_with_stats(
            season.summarize_live_performance(pre_close_df)
        )
        settlements_df = warehouse.replace(
            SETTLEMENTS_REPORT_PATH(summer),
            savings.compute_settlements(sites_df, performance_df, prices),
        )
        _finalise_labels(warehouse, summer)
        floors_df = warehouse.replace(
            FLOORS_MODEL_PATH(summer), rules.compute_forecast_floors(post_close_df)
        )
        warehouse.replace(
            CLASSIFIERS_MODEL_PATH(summer),
            classifier.fit_completed_summers(post_close_df),
        )
        tail_fits_df = warehouse.replace(
            TAILS_MODEL_PATH(summer), tails.fit_tails(post_close_df)
        )
        model_versions = {
            "old": (
                rules.compute_forecast_floors(pre_close_df),
                tails.fit_tails(pre_close_df),
            ),
            "new": (floors_df, tail_fits_df),
        }
        return warehouse.replace(
            CLOSING_REPORT_PATH(summer),
            season.build_closing_report(performance_df, settlements_df, model_versions),
        )


def _finalise_labels(warehouse: Warehouse, summer: int) -> None:
    """Mark the summer's labels complete and advance the label mart's as-of date, so later updates keep them complete."""
    day_after_summer = date(summer, *calendar.SUMMER_END) + timedelta(days=1)
    as_of = max(day_after_summer.isoformat(), warehouse.notes(LABEL_MART)["as_of"])
    provisional_df = warehouse.read(LABEL_MART, f"year <= {summer}").filter(
        "NOT is_complete_summer"
    )
    warehouse.merge(
        LABEL_MART,
        provisional_df,
        season.mark_complete_through(provisional_df, summer),
        as_of=as_of,
    )


def predict_peak_days(warehouse: Warehouse, summer: int) -> DataFrame:
    """Return the rule and classifier predictions for each stored day of a summer, using the previous summer's saved models.

    No models are fitted and no other year is read, so this is the job to run each morning after an update.
    """
    marts = warehouse.marts()
    floors_df, classifiers_df = (
        marts.read(model_path(summer - 1))
        for model_path in (FLOORS_MODEL_PATH, CLASSIFIERS_MODEL_PATH)
    )
    return season.compute_alarm_decisions(
        read_summer_days(marts, f"year = {summer}"), floors_df, classifiers_df
    )
