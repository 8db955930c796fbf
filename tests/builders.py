"""Test data builders. All codes, names and values are synthetic, and all data errors are intentional."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from gridcrest.sources.tables import SCHEMAS
from tests.support import make_arrow_table, at, make_df

LOADED_AT = at("2026-07-01T00:00")
FIRST_PAGE = "page_001_offset_000000.json"


def raw_row(run_id, period, value, series="D", respondent="R1", loaded_at=LOADED_AT):
    return {
        "run_id": run_id,
        "source_file": f"{respondent}/{run_id}/{series}/{FIRST_PAGE}",
        "source_page": 1,
        "source_offset": 0,
        "period_text": period,
        "respondent": respondent,
        "series_type": series,
        "value_text": value,
        "loaded_at_utc": loaded_at,
    }


def make_run_row(
    run_id,
    completed_at="2024-01-01",
    status="complete",
    respondent="R1",
    loaded_at=LOADED_AT,
):
    return {
        "run_id": run_id,
        "respondent": respondent,
        "status": status,
        "completed_at_utc": completed_at and at(completed_at),
        "loaded_at_utc": loaded_at,
    }


def make_station(code, weight, area="A1"):
    return {
        "station": code,
        "source_id": f"ID{code}",
        "station_name": code,
        "area": area,
        "weight": weight,
    }


def make_observation(code, observed_at, temperature, received_at=LOADED_AT):
    return {
        "source_id": f"ID{code}",
        "date_text": observed_at,
        "temperature_text": temperature,
        "received_at_utc": received_at,
    }


def make_input_df(spark, table_name, rows):
    return make_df(spark, SCHEMAS[table_name], rows)


def make_archive_rows(files):
    return [
        (path, text, LOADED_AT + timedelta(seconds=i * 7919 % 101))
        for i, (path, text) in enumerate(files.items())
    ]


def make_files_df(spark, files):
    return make_input_df(spark, "load_files", make_archive_rows(files))


def write_files(root: Path, files: dict[str, str]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def write_tables(data_dir: Path, **tables) -> str:
    """Write every input table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_page_record(period, value="50000", series="D", respondent="R1"):
    return {"period": period, "respondent": respondent, "type": series, "value": value}


def make_page(records, total=None):
    return json.dumps(
        {
            "response": {
                "total": str(len(records)) if total is None else total,
                "data": records,
            }
        }
    )


def make_run_manifest(run_id, **changes):
    fields = {
        "status": "complete",
        "run_id": run_id,
        "series_types": ["D", "DF", "NG", "TI"],
        "started_at_utc": "2026-07-10T06:00:00Z",
        "completed_at_utc": "2026-07-10T02:30:00.250000-04:00",
    }
    return json.dumps(fields | changes)


def make_series_manifest(series, total, page_files=(FIRST_PAGE,), **changes):
    fields = {
        "status": "complete",
        "series_type": series,
        "server_total": total,
        "downloaded_rows": total,
    }
    return json.dumps(
        fields
        | {"page_count": len(page_files), "page_files": list(page_files)}
        | changes
    )


def make_load_run(
    run_id, demand: dict[str, str | None], respondent="R1", **manifest_overrides
):
    """Build the files of a valid load run with the given demand per period. The other series are empty."""
    files = {
        f"{respondent}/{run_id}/run_manifest.json": make_run_manifest(
            run_id, **manifest_overrides
        )
    }
    for series in ("D", "DF", "NG", "TI"):
        records = [
            make_page_record(*reading, series, respondent)
            for reading in demand.items()
            if series == "D"
        ]
        files[f"{respondent}/{run_id}/{series}/manifest.json"] = make_series_manifest(
            series, len(records)
        )
        files[f"{respondent}/{run_id}/{series}/{FIRST_PAGE}"] = make_page(records)
    return files


def make_corrupt_load_landing() -> dict[str, str]:
    """Build the files of a load landing directory with one run per download failure mode."""
    demand = {"2023-07-01T20": "90000", "2023-07-01T21": None}
    valid_records = [make_page_record(*reading) for reading in demand.items()]
    second_page = "page_2_offset_5000.json"
    tenth_page = "page_10_offset_45000.json"
    long_numbers = [
        int("-93".ljust(size, digit))
        for size in (19, 20, 21, 41, 401, 1201)
        for digit in "07"
    ]
    overrides_by_run = {
        "sound": {
            f"D/{FIRST_PAGE}.tmp": '{"resp',
            f"D/{second_page}": make_page([make_page_record("2023-07-02T00")]),
        },
        "cut_manifest": {"run_manifest.json": make_run_manifest("cut_manifest")[:-9]},
        "trailing_text": {
            "run_manifest.json": make_run_manifest("trailing_text") + " ] {}"
        },
        "two_objects": {"run_manifest.json": make_run_manifest("two_objects") + ",{}"},
        "list_manifest": {
            "run_manifest.json": f"[{make_run_manifest('list_manifest')}]"
        },
        "empty_manifest": {"run_manifest.json": "", "D/manifest.json": "{}"},
        "failed": {
            "run_manifest.json": make_run_manifest(
                "failed", status="failed", error={"message": "timed out"}
            )
        },
        "wrong_types": {
            "run_manifest.json": make_run_manifest(
                7, series_types="D", error="none", start=["x"], end="é"
            )
        },
        "reordered": {
            "run_manifest.json": make_run_manifest(
                "other", series_types=["DF", "D", "NG", "TI"]
            )
        },
        "no_offset": {
            "run_manifest.json": make_run_manifest(
                "no_offset", completed_at_utc="2026-07-10T06:30:00"
            )
        },
        "repeated_keys": {
            "run_manifest.json": '{"status": "running", '
            + make_run_manifest("repeated_keys", end=1.5)[1:],
            f"D/{FIRST_PAGE}": make_page(valid_records).replace(
                '{"period"', '{"value": "1", "note": 1, "note": 2, "period"'
            ),
        },
        "long_numbers": {
            "run_manifest.json": make_run_manifest(
                "long_numbers", started_at_utc="20260710T0600Z", start=10**40
            ),
            f"D/{FIRST_PAGE}": make_page(
                [
                    10**50,
                    *(
                        make_page_record(str(i), number)
                        for i, number in enumerate(long_numbers)
                    ),
                ]
            ),
        },
        "bad_series": {
            "D/manifest.json": make_series_manifest(
                "DF", 2, status="running", downloaded_rows=1, page_count=3
            ),
            "DF/manifest.json": make_series_manifest("DF", "0"),
            "NG/manifest.json": make_series_manifest(
                "NG", 0, [FIRST_PAGE, second_page, tenth_page, FIRST_PAGE]
            ),
            "TI/manifest.json": "null",
        },
        "bad_pages": {
            "D/manifest.json": make_series_manifest(
                "D", 2, [second_page, "page_3.json", FIRST_PAGE, tenth_page]
            ),
            f"D/{second_page}": make_page([], 2),
            "D/page_3.json": make_page(valid_records[:1], 2),
            f"D/{tenth_page}": make_page([], 2),
            f"DF/{FIRST_PAGE}": "",
            f"NG/{FIRST_PAGE}": make_page([], " 0"),
            f"TI/{FIRST_PAGE}": make_page([], 5),
        },
        "bad_rows": {
            f"D/{tenth_page}": make_page(
                [make_page_record("2023-07-03T00"), valid_records[0]]
            ),
            f"D/{second_page}": make_page(
                [
                    None,
                    ["2023-07-03T00", 0],
                    '{"period": "2023-07-03T00"}',
                    make_page_record("2023-07-03T00", respondent="r1"),
                    make_page_record("2023-07-03T00", series="D "),
                    make_page_record(""),
                    make_page_record(2023070300),
                    make_page_record("2023-07-03T00", 61000)
                    | {"type-name": None, "typeName": "Demand", "valueUnits": "MWh"},
                    make_page_record("yesterday", " 1\t")
                    | {"note": {"z": 1, "a": ["\u00f8", '"']}},
                    {},
                ]
            ),
        },
    }
    files = {"R2/orphan/D/" + FIRST_PAGE: make_page([]), "R3/stray.txt": "not in a run"}
    for run_id, overrides in overrides_by_run.items():
        files |= make_load_run(run_id, demand) | {
            f"R1/{run_id}/{path}": text for path, text in overrides.items()
        }
    return files


STATIONS = [
    make_station("S1", 0.75),
    make_station("S2", 0.25),
    make_station("S3", 0.9, "A2"),
    make_station("S4", 0.0, "A3"),
]


def make_edge_case_tables(seed: int = 5) -> dict[str, list]:
    """Build small input tables with ties, gaps, duplicates, late revisions, malformed values and ambiguous codes."""
    rng = random.Random(seed)
    dirty_values = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "1e999",
        "0",
        "-5",
        "900000",
        " 5.5e4 ",
        "1_000",
        "60000d",
        "+61000.",
        "6e4\n",
    ]
    date_ranges = [(5, 30, 14), (7, 12, 16), (9, 27, 6), (11, 4, 3), (12, 30, 2)]
    dates = [
        date(y, m, d) + timedelta(i)
        for y in (2022, 2023, 2025, 2026)
        for m, d, n in date_ranges
        for i in range(n)
    ]
    hours = [
        datetime(day.year, day.month, day.day, hour)
        for day in dates
        for hour in (3, 4, 5, 6, 20, 21)
    ]

    runs, raw_rows = [], []
    run_specs = [
        ("a", None, "complete", 0.9),
        ("b", "2023-10-15", "complete", 0.6),
        ("c", "2023-10-15", "complete", 0.1),
        ("d", "2026-02-01", "complete", 0.1),
        ("e", "2022-10-01", "complete", 0.3),
        ("f", "2026-03-01", "failed", 0.1),
        ("g", "2026-04-01", "Complete", 0.1),
    ]
    for respondent, series_types in {
        "NA": "D DF NG TI XS",
        ' r "1", ': "D DF",
        "": "D",
        "R4": "DF",
    }.items():
        for run_index, (name, completed_at, status, sample_fraction) in enumerate(
            run_specs
        ):
            run_id = f"{name}-{respondent}"
            loaded_at = at("2025-11-01") + timedelta(days=25 * run_index)
            runs.append(
                make_run_row(run_id, completed_at, status, respondent, loaded_at)
            )
            for code in series_types.split():
                periods = [f"{hour:%Y-%m-%dT%H}" for hour in hours]
                periods += ["2023-02-30T01", "2023-07-13T24", "2023-7-13T5", ""]
                for period in rng.sample(periods, int(sample_fraction * len(periods))):
                    value = (
                        rng.choice(dirty_values)
                        if rng.random() < 0.1
                        else str(500 * rng.randint(100, 130))
                    )
                    raw_rows.append(
                        raw_row(run_id, period, value, code, respondent, loaded_at)
                    )
    raw_rows += rng.sample(raw_rows, 300) + [
        raw_row("uncatalogued", "2023-07-13T20", "170000", respondent="NA")
    ]
    runs.append(make_run_row("no rows", respondent="R5"))

    observations = []
    for hour in hours:
        for code in rng.choices(["S1", "S2", "S3", "S4", "s1"], k=5):
            observed_at = (
                hour + timedelta(minutes=rng.choice([-30, -6, 0, 6, 29]))
            ).isoformat()
            temperature = rng.choice(
                [None, " ", "-9999", "-9999.00", "hot", "51", *map(str, range(5, 35))]
            )
            received_at = LOADED_AT + timedelta(days=rng.randrange(9))
            observations.append(
                make_observation(
                    code,
                    rng.choice([observed_at] * 30 + [None, observed_at[:-3]]),
                    temperature,
                    received_at,
                )
            )
    observations += rng.sample(observations, 50) + [{"received_at_utc": LOADED_AT}] * 2

    bulk_rows = [
        (
            rng.choice(["NA", "NA", "", None]),
            rng.choice([*hours, None]),
            rng.choice([None, 0.0, 7e4, 8e4]),
            "h1.csv",
            issued_at,
        )
        for issued_at in rng.choices([at("2024-01-21"), at("2024-07-21")], k=3000)
    ]
    return {
        "load_landed": raw_rows,
        "load_runs": runs,
        "load_series_runs": [
            (run["run_id"], "D", "Demand", 98, 98, 1) for run in runs + runs[:3]
        ],
        "bulk_demand": bulk_rows,
        "respondents": [("NA", None, "A1"), (' r "1", ', None, "A3"), ("", None, None)],
        "weather_stations": STATIONS,
        "weather_obs": observations,
        "curtail_sites": [
            (1, "NA", None, 10.0, None, None),
            (2, "NA", None, 2.5, 0.1, 9000.0),
            (3, "NA", None, None, 0.5, 0.0),
            (4, "", None, 0.0, 1.0, 1.0),
            (5, None, None, 4.0, None, None),
            (6, "R4", None, 4.0, None, None),
        ],
    }


DAILY_SCHEMA = """
    respondent string, date_local date, summer_year int, daily_peak_mw double, df_peak_mw double, temp_max_c double"""


def summer(peaks, year=2023, respondent="R1", forecasts=None):
    """Build one daily row per peak, starting on 1 June."""
    days = enumerate(zip(peaks, forecasts or peaks, strict=True))
    return [
        (respondent, date(year, 6, 1) + timedelta(i), year, peak, forecast, 30.0)
        for i, (peak, forecast) in days
    ]


def make_summer_history(respondent, years, n_days, seed):
    """Build daily rows with temperature-driven peaks and noisy forecasts, with a null peak and forecast each summer."""
    rng, rows = random.Random(seed), []
    for year in years:
        for i in range(n_days):
            temperature = 24 + 6 * math.sin(math.pi * i / n_days) + rng.gauss(0, 2)
            peak = 40_000 + 2_000 * temperature + rng.gauss(0, 2_000)
            forecast = None if i == 2 else peak + rng.gauss(0, 2_500)
            rows.append(
                (
                    respondent,
                    date(year, 6, 1) + timedelta(i),
                    year,
                    None if i == 9 else peak,
                    forecast,
                    temperature,
                )
            )
    return rows
