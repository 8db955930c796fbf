"""CSV feeds for dashboards and spreadsheets, with a header row, ``NA`` for null, and ``TRUE``/``FALSE`` booleans."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructType

NULL_MARKER = "NA"

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


@dataclass(frozen=True)
class Feed:
    """A named set of CSV files with a declared schema.

    String columns in a feed are never null, so a code that is literally ``NA`` is read back unchanged.
    """

    name: str
    schema: str

    def write(self, df: DataFrame, folder: str) -> None:
        """Write the schema's columns to a new folder, with rows sorted within each file."""
        fields = StructType.fromDDL(self.schema)
        columns = (
            (
                f"upper(string({f.name})) AS {f.name}"
                if f.dataType == BooleanType()
                else f.name
            )
            for f in fields
        )
        sorted_df = df.selectExpr(*columns).sortWithinPartitions(*fields.names)
        sorted_df.write.options(**_CSV_OPTIONS).csv(folder)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the feed, failing on any row that does not match the schema."""
        reader = spark.read.schema(self.schema).options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        df = reader.csv(folder)
        return df.fillna(
            NULL_MARKER,
            [field.name for field in df.schema if field.dataType == StringType()],
        )


SUMMER_DAYS = Feed(
    "summer_days",
    """respondent string, date_local date, summer_year int, daily_peak_mw double, is_top5 boolean, hour_of_peak int,
       axis_date date""",
)
ERROR_REGIMES = Feed(
    "error_regimes",
    "respondent string, month_local int, hr_local int, daytype string, mape double, bias_mw double, n_hours bigint",
)
FORECAST_BIAS = Feed(
    "forecast_bias", "respondent string, n_hours bigint, mape double, bias_mw double"
)
DEMAND_PREDICTIONS = Feed(
    "demand_predictions",
    """respondent string, ts_utc timestamp_ntz, ts_local timestamp_ntz, demand_mw double, forecast_mw double,
       pred_gam double""",
)
TAIL_PARAMETERS = Feed(
    "tail_parameters",
    """respondent string, u double, n_exceed bigint, n_clusters bigint, n_summers bigint, exceed_per_summer double,
       sigma double, xi double, se_sigma double, se_xi double""",
)
RULE_SCORES = Feed(
    "rule_scores",
    "respondent string, summer_year int, peak_days bigint, caught bigint, alarms bigint",
)
PEAK_PROBABILITIES = Feed(
    "peak_probabilities",
    "respondent string, date_local date, summer_year int, is_top5 boolean, penalty double, p_hat double",
)
NESTED_SCORES = Feed(
    "nested_scores",
    "respondent string, summer_year int, tau_star double, caught bigint, alarms bigint",
)
OUTCOMES = Feed(
    "outcomes",
    """respondent string, date_local date, summer_year int, p_hat double, is_top5 boolean, alarm boolean,
       outcome string, daily_peak_mw double""",
)
STRESS_REPLICATES = Feed(
    "stress_replicates",
    "respondent string, sd_c double, seed int, caught bigint, med_alarms double",
)
SAVINGS_REPLICATES = Feed(
    "savings_replicates",
    "respondent string, rep int, ev_low double, ev_mid double, ev_high double",
)
PEAK_HISTOGRAM = Feed(
    "peak_histogram",
    "respondent string, bin_mw bigint, n_days bigint, top5_days bigint",
)
SAVINGS_HISTOGRAM = Feed(
    "savings_histogram", "respondent string, bin_dollars bigint, n_replicates bigint"
)
