"""Run a warehouse job or a named query. Every command prints the first rows of its report."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate
from gridcrest.functions.literals import literal
from gridcrest.jobs import (
    analyse,
    build,
    ingest_load,
    ingest_weather,
    publish,
    season,
    staging,
    update,
)
from gridcrest.operators.savings import Prices
from gridcrest.plans.catalog import QUERIES
from gridcrest.plans.dataset import DEFAULT_OPTIONS, Dataset, Options
from gridcrest.session import build_session, build_local_session
from gridcrest.sources.warehouse import COMPOSITES, LOAD_READINGS

_PRICE_UNITS = {
    "low_rate": "dollars per MW-day of capacity",
    "mid_rate": "dollars per MW-day of capacity",
    "high_rate": "dollars per MW-day of capacity",
    "capture_share": "the share of a saving realised, for sites that state none",
    "event_cost": "dollars per MW and alarm, for sites that state none",
}


def _load(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Ingest each respondent's latest complete run, or a specified run, and rebuild load staging."""
    outcomes = ingest_load.ingest(
        data.warehouse, data.landing_dir("load_files"), args.run
    )
    return ingest_load.ingest_report(data.warehouse, outcomes)


def _backfill(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Ingest every pending run and rebuild load staging."""
    return ingest_load.backfill(data.warehouse, data.landing_dir("load_files"))


def _load_weather(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Ingest each area's latest complete run, or a specified run, and rebuild the weather composite."""
    stations_df = data.table("weather_stations")
    outcomes = ingest_weather.ingest(
        data.warehouse, data.landing_dir("weather_files"), stations_df, args.run
    )
    return ingest_weather.ingest_report(data.warehouse, outcomes)


def _load_feed(data: Dataset, _: argparse.Namespace) -> DataFrame:
    """Rebuild the weather composite for the readings feed, which is stored separately from the station-file composite."""
    composite_df = staging.rebuild_feed_composite(
        data.warehouse, data.table("weather_stations")
    )
    return group_and_aggregate(
        composite_df,
        ["area"],
        "count(*) AS composite_hours",
        "max(ts_utc) AS last_ts_utc",
    )


def _patch(data: Dataset, _: argparse.Namespace) -> DataFrame:
    """Patch quarantined demand hours from the bulk demand data, and list the patched hours."""
    staging.patch_demand(data.warehouse, data.table("bulk_demand"))
    readings_df = data.warehouse.read(LOAD_READINGS)
    return readings_df.filter("patched_at_utc IS NOT NULL").select(
        "respondent", "ts_utc", "value_mw", "patched_reason"
    )


def _build_marts(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Rebuild the marts from load and weather staging."""
    return build.build_marts(
        data.warehouse, data.table("respondents"), data.options.as_of, args.weather
    )


def _update(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Incrementally update all four marts, optionally merging landing files, runs, late weather data or patches first."""
    warehouse = data.warehouse
    respondents_df = data.table("respondents")
    if args.landings:
        landing_dirs = data.landing_dir("load_files"), data.landing_dir("weather_files")
        return update.with_landings(
            warehouse, *landing_dirs, data.table("weather_stations"), respondents_df
        )
    if args.runs_since:
        runs_df = warehouse.load.read().runs.filter(
            f"loaded_at_utc >= {literal(args.runs_since)}"
        )
        return update.with_runs(warehouse, runs_df, respondents_df)
    if args.weather_since:
        return update.with_weather(
            warehouse,
            args.weather_since,
            data.table("weather_stations"),
            respondents_df,
        )
    if args.patches:
        return update.with_patches(warehouse, data.table("bulk_demand"), respondents_df)
    return update.catch_up(warehouse, respondents_df)


def _close_summer(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Finalise a completed summer's labels, settle each site's savings, and save the models for the next summer."""
    sites_df = data.table("curtail_sites")
    options = data.options
    return season.close_summer(
        data.warehouse, sites_df, args.summer, options.as_of, options.prices
    )


def _status(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """List the staging tables and marts with their revision, their weather source, and whether they are up to date."""
    snapshot = data.warehouse.at(args.commit)
    metadata_by_table = {
        name: snapshot.notes(name)
        for name in snapshot.names()
        if name.startswith(("staging/", "marts/"))
    }
    rows = [
        (
            snapshot.commit_no(),
            name,
            metadata["revision"],
            metadata.get("weather"),
            snapshot.is_current(name),
        )
        for name, metadata in metadata_by_table.items()
    ]
    return data.spark.createDataFrame(
        rows,
        "commit_no int, name string, revision int, weather string, current boolean",
    )


def _build_all(data: Dataset, _: argparse.Namespace) -> DataFrame:
    """Ingest both landing folders, then build the marts."""
    landing_dirs = data.landing_dir("load_files"), data.landing_dir("weather_files")
    reference_dfs = data.table("weather_stations"), data.table("respondents")
    return build.build_all(
        data.warehouse, *landing_dirs, *reference_dfs, data.options.as_of
    )


def _publish(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Backtest on the stored marts and write the dashboard's feeds."""
    days_df = build.read_summer_days(data.warehouse.at(args.commit))
    return publish.publish_dashboard(
        data.warehouse, days_df, data.options.seed, data.options.prices
    )


def _analyse(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Run the forecast baseline, both backtests and the tail fit on the stored marts."""
    return analyse.analyse_marts(data.warehouse, data.options.test_year, args.commit)


def _query(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Run a named query on the input tables, and on the warehouse if one is given."""
    return QUERIES[args.name](data.spark, data.data_dir, data.options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridcrest", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    optional_flags = {
        "--load-landing": {
            "help": "the load landing folder (default: unpack the load_files table)"
        },
        "--weather-landing": {
            "help": "the weather landing folder (default: unpack the weather_files table)"
        },
        "--run": {
            "help": "load only this <owner>/<run folder> instead of the newest runs"
        },
        "--weather": {"choices": COMPOSITES, "help": "the source of temperatures"},
        "--commit": {
            "type": int,
            "help": "read the tables as of this commit (default: the last)",
        },
    }

    def add_command(
        name: str, job: Callable[..., DataFrame], *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(
            job=job, load_landing=None, weather_landing=None, weather=None
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--warehouse",
            required=job is not _query,
            help="the folder for tables and feeds",
        )
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="summers that ended before this date are complete (default: today)",
        )
        subparser.add_argument(
            "--seed",
            type=int,
            default=DEFAULT_OPTIONS.seed,
            help="for resampling (default: %(default)s)",
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine, sized for so many cores"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole report to this new Parquet folder",
        )
        for price_name, default in (
            asdict(DEFAULT_OPTIONS.prices).items()
            if job in (_publish, _close_summer, _query)
            else ()
        ):
            flag = f"--{price_name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=float,
                default=default,
                help=f"{_PRICE_UNITS[price_name]} (default: %(default)s)",
            )
        for flag in flags:
            subparser.add_argument(flag, **optional_flags[flag])
        return subparser

    add_command("load", _load, "--load-landing", "--run")
    add_command("backfill", _backfill, "--load-landing")
    add_command("load-weather", _load_weather, "--weather-landing", "--run")
    add_command("load-feed", _load_feed)
    add_command("patch", _patch)
    add_command("build-marts", _build_marts, "--weather")
    add_command("build-all", _build_all, "--load-landing", "--weather-landing")
    update_modes = add_command(
        "update", _update, "--load-landing", "--weather-landing"
    ).add_mutually_exclusive_group()
    update_modes.add_argument(
        "--landings",
        action="store_true",
        help="load and merge what is new in the landing folders",
    )
    timestamp_kwargs = {"type": datetime.fromisoformat, "metavar": "UTC_TIME"}
    update_modes.add_argument(
        "--runs-since",
        **timestamp_kwargs,
        help="merge the runs loaded from this time on",
    )
    update_modes.add_argument(
        "--weather-since",
        **timestamp_kwargs,
        help="merge the feed's readings received from this time on",
    )
    update_modes.add_argument(
        "--patches",
        action="store_true",
        help="rescue quarantined hours from the bulk figures",
    )
    add_command("close-summer", _close_summer).add_argument(
        "summer", type=int, metavar="YEAR"
    )
    add_command("status", _status, "--commit")
    add_command("analyse", _analyse, "--commit")
    add_command("publish", _publish, "--commit")
    query_parser = add_command(
        "query", _query, "--load-landing", "--weather-landing", "--weather"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_local_session(args.cores) if args.cores else build_session()
    prices = Prices(
        **{name: value for name, value in vars(args).items() if name in _PRICE_UNITS}
    )
    options = Options(
        as_of=args.as_of,
        seed=args.seed,
        prices=prices,
        output_dir=args.warehouse,
        weather=args.weather or DEFAULT_OPTIONS.weather,
        load_landing=args.load_landing,
        weather_landing=args.weather_landing,
    )
    report_df = args.job(Dataset(spark, args.data, options), args)
    if args.save:
        report_df.write.parquet(args.save)
        report_df = spark.read.parquet(args.save)
    report_df.show(truncate=False)
