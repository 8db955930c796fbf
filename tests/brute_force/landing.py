"""Reference implementation that parses and validates landing folders file by file, given a dict of path to text."""

import json
import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

SERIES = ["D", "DF", "NG", "TI"]
PAGE_PATTERN = re.compile(r"page_([0-9]+)_offset_([0-9]+)\.json")
STATION_FILE_PATTERN = re.compile(r"([^/]+)/([^/]+)/[0-9]+/OBS_([^/]+)_([0-9]+)\.psv")
MISSING_VALUES = ("", "-9999", "-9999.0")
DETAIL_SUFFIXES = [
    "",
    "_Measurement_Code",
    "_Quality_Code",
    "_Report_Type",
    "_Source_Code",
    "_Source_Station_ID",
]
REQUIRED_COLUMNS = {"STATION", "Station_name", "DATE", "LATITUDE", "LONGITUDE"} | {
    name + suffix
    for name in ("temperature", "dew_point_temperature")
    for suffix in DETAIL_SUFFIXES
}


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_typed_field(document, name, expected_type):
    value = (document or {}).get(name)
    return value if type(value) is expected_type else None


def get_string_list(document, name):
    values = get_typed_field(document, name, list)
    return (
        values
        if values is not None and all(isinstance(value, str) for value in values)
        else None
    )


def parse_utc_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp.astimezone(UTC).replace(tzinfo=None) if timestamp.tzinfo else None


def run_manifests(files):
    for path, text in files.items():
        parts = path.split("/")
        if parts[2:] != ["run_manifest.json"]:
            continue
        document = parse_json_object(text)
        times = [
            get_typed_field(document, name, str)
            for name in ("started_at_utc", "completed_at_utc")
        ]
        yield {
            "owner": parts[0],
            "run_folder": parts[1],
            "readable": document is not None,
            "run_id": get_typed_field(document, "run_id", str),
            "status": get_typed_field(document, "status", str),
            "series_types": get_string_list(document, "series_types"),
            "query_start": get_typed_field(document, "start", str),
            "query_end": get_typed_field(document, "end", str),
            "error_message": get_typed_field(
                get_typed_field(document, "error", dict), "message", str
            ),
            "started_at_utc": parse_utc_timestamp(times[0]),
            "completed_at_utc": parse_utc_timestamp(times[1]),
            "bad_time": (
                None
                if document is None
                else any(t is not None and not parse_utc_timestamp(t) for t in times)
            ),
        }


def series_manifests(files):
    for path, text in files.items():
        parts = path.split("/")
        if (
            parts[3:] == ["manifest.json"]
            and (document := parse_json_object(text)) is not None
        ):
            yield {
                **dict(zip(["respondent", "run_folder", "series_folder"], parts)),
                **{
                    name: get_typed_field(document, name, str)
                    for name in ("status", "series_type", "series_name")
                },
                **{
                    name: get_typed_field(document, name, int)
                    for name in ("server_total", "downloaded_rows", "page_count")
                },
                **{
                    name: get_typed_field(document, name, str)
                    for name in ("first_period", "last_period")
                },
                "page_files": get_string_list(document, "page_files"),
            }


def get_complete_runs(files):
    return {
        (run["owner"], run["run_folder"])
        for run in run_manifests(files)
        if run["status"] == "complete"
    }


def get_latest_runs(files):
    return dict(sorted(get_complete_runs(files)))


def list_run_folders(files):
    return {tuple(path.split("/")[:2]) for path in files if path.count("/") >= 2}


def list_page_paths(files):
    pages = [
        path
        for path in files
        if path.count("/") == 3 and PAGE_PATTERN.fullmatch(path.split("/")[3])
    ]
    return sorted(pages, key=lambda path: (int(PAGE_PATTERN.search(path)[1]), path))


def parse_page_data(text):
    return get_typed_field(
        get_typed_field(parse_json_object(text), "response", dict), "data", list
    )


def page_rows(files):
    for path in list_page_paths(files):
        for row_no, element in enumerate(parse_page_data(files[path]) or []):
            if not isinstance(element, dict):
                continue
            fields = {
                key: None if value is None else str(value)
                for key, value in element.items()
            }
            yield {
                "source_file": path,
                "row_no": row_no,
                "run_id": path.split("/")[1],
                "source_page": int(PAGE_PATTERN.search(path)[1]),
                "source_offset": int(PAGE_PATTERN.search(path)[2]),
                "period_text": fields.get("period"),
                "respondent": fields.get("respondent"),
                "respondent_name": fields.get(
                    "respondent-name", fields.get("respondentName")
                ),
                "series_type": fields.get("type"),
                "series_name": fields.get("type-name", fields.get("typeName")),
                "value_text": fields.get("value"),
                "value_units": fields.get("value-units", fields.get("valueUnits")),
                "raw_row": json.dumps(element, sort_keys=True),
            }


def check_manifests(files):
    runs = {
        (run["owner"], run["run_folder"]): run
        for run in run_manifests(files)
        if run["readable"]
    }
    series_by_key = {
        (s["respondent"], s["run_folder"], s["series_folder"]): s
        for s in series_manifests(files)
    }
    for owner, folder in list_run_folders(files):
        run = runs.get((owner, folder))
        if run is None or run["status"] != "complete":
            yield owner, folder, "", "not_complete" if run else "no_manifest"
            continue
        checks = {
            ("", "wrong_id"): run["run_id"] == folder,
            ("", "wrong_series_list"): run["series_types"] == SERIES,
            ("", "bad_time"): run["started_at_utc"] and run["completed_at_utc"],
        }
        for series_type in SERIES:
            series = series_by_key.get((owner, folder, series_type))
            checks[series_type, "no_manifest"] = series
            if series:
                page_files, total = series["page_files"], series["server_total"]
                checks[series_type, "not_complete"] = series["status"] == "complete"
                checks[series_type, "wrong_series"] = (
                    series["series_type"] == series_type
                )
                checks[series_type, "short_download"] = (
                    total is not None and series["downloaded_rows"] == total
                )
                checks[series_type, "page_count"] = page_files is not None and series[
                    "page_count"
                ] == len(page_files)
                checks[series_type, "missing_page"] = all(
                    f"{owner}/{folder}/{series_type}/{name}" in files
                    for name in page_files or []
                )
        yield from (
            (owner, folder, *check) for check, passed in checks.items() if not passed
        )


def check_pages(files):
    for series in series_manifests(files):
        run_key = series["respondent"], series["run_folder"]
        folder = "/".join([*run_key, series["series_folder"]])
        expected_rows = series["server_total"]
        row_count = 0
        for name in dict.fromkeys(series["page_files"] or []):
            path = f"{folder}/{name}"
            if path not in files:
                continue
            data = parse_page_data(files[path])
            total = (
                get_typed_field(parse_json_object(files[path]), "response", dict) or {}
            ).get("total")
            is_valid = data is not None and (
                type(total) is int
                or (isinstance(total, str) and re.fullmatch("[0-9]+", total))
            )
            if not PAGE_PATTERN.fullmatch(name):
                yield path, *run_key, "bad_name"
            elif not is_valid:
                yield path, *run_key, "bad_envelope"
            elif int(total) != expected_rows:
                yield path, *run_key, "total_mismatch"
            elif not data and row_count < expected_rows:
                yield path, *run_key, "early_empty"
            row_count += len(data) if is_valid else 0
        if row_count != expected_rows:
            yield f"{folder}/manifest.json", *run_key, "row_count"


def check_page_rows(files):
    seen = set()
    for path in list_page_paths(files):
        owner, folder, series_type, _ = path.split("/")
        for row_no, element in enumerate(parse_page_data(files[path]) or []):
            if not isinstance(element, dict):
                fault = "not_object"
            elif element.get("respondent") != owner:
                fault = "wrong_respondent"
            elif element.get("type") != series_type:
                fault = "wrong_series"
            elif not get_typed_field(element, "period", str):
                fault = "missing_period"
            elif (owner, folder, series_type, element["period"]) in seen:
                fault = "repeated_period"
            else:
                seen.add((owner, folder, series_type, element["period"]))
                continue
            yield path, row_no, owner, folder, fault


def readiness(files):
    series_by_key = {
        (s["respondent"], s["run_folder"], s["series_folder"]): s
        for s in series_manifests(files)
    }
    row_counts = Counter(
        tuple(row["source_file"].split("/")[:3]) for row in page_rows(files)
    )
    broken_counts = Counter(
        tuple(path.split("/")[:3])
        for path in list_page_paths(files)
        if parse_page_data(files[path]) is None
    )
    complete_runs = get_complete_runs(files)
    for series_key, n_pages in Counter(
        tuple(path.split("/")[:3]) for path in list_page_paths(files)
    ).items():
        expected_rows = series_by_key.get(series_key, {}).get("downloaded_rows")
        is_ready = (
            series_key[:2] in complete_runs
            and not broken_counts[series_key]
            and row_counts[series_key] == expected_rows
        )
        yield *series_key, n_pages, broken_counts[series_key], row_counts[
            series_key
        ], expected_rows, is_ready


def load(files, folders, raw_rows, runs):
    """Load the folders and return each folder's outcome, the updated raw rows and the updated run catalog."""
    invalid_runs = {row[:2] for row in check_manifests(files)} | {
        row[1:3] for row in check_pages(files)
    }
    invalid_runs |= {row[2:4] for row in check_page_rows(files)}
    existing_ids = {run["run_id"] for run in runs}
    outcomes = {
        f: (
            "already_loaded"
            if f[1] in existing_ids
            else "rejected" if f in invalid_runs else "loaded"
        )
        for f in folders
    }
    loaded_ids = {
        folder for (_, folder), outcome in outcomes.items() if outcome == "loaded"
    }
    listed_pages = {
        "/".join(
            [series["respondent"], series["run_folder"], series["series_folder"], name]
        )
        for series in series_manifests(files)
        if series["run_folder"] in loaded_ids
        for name in series["page_files"]
    }
    raw_rows = [row for row in raw_rows if row["run_id"] not in loaded_ids]
    raw_rows += [row for row in page_rows(files) if row["source_file"] in listed_pages]
    runs = runs + [
        run | {"respondent": run["owner"]}
        for run in run_manifests(files)
        if run["run_folder"] in loaded_ids
    ]
    return outcomes, raw_rows, runs


def parse_station_file(text):
    lines = [
        line.split("|")
        for line in re.split("\r?\n", text.removeprefix("\ufeff"))
        if line
    ]
    return (
        (lines[0], [dict(zip(lines[0], line)) for line in lines[1:]])
        if lines
        else ([], [])
    )


def station_rows(files):
    for path, text in files.items():
        if match := STATION_FILE_PATTERN.fullmatch(path):
            for row in parse_station_file(text)[1]:
                values = (
                    row.get(name) or None
                    for name in (
                        "STATION",
                        "DATE",
                        "temperature",
                        "dew_point_temperature",
                    )
                )
                yield path, match[1], match[2], *values


def station_profiles(files):
    for path, text in files.items():
        if not (match := STATION_FILE_PATTERN.fullmatch(path)):
            continue
        header, rows = parse_station_file(text)
        source_ids, dates, temperatures, dew_points = (
            [row.get(name, "").strip(" ") for row in rows]
            for name in ("STATION", "DATE", "temperature", "dew_point_temperature")
        )
        temperature_count = sum(value not in MISSING_VALUES for value in temperatures)
        faults = {
            "missing_columns": REQUIRED_COLUMNS - set(header),
            "wrong_station": any(source_id != match[3] for source_id in source_ids),
            "wrong_year": any(
                not date_text.startswith(match[4] + "-") for date_text in dates
            ),
            "no_rows": not rows,
            "no_temperature": rows and not temperature_count,
        }
        yield {
            "file_path": path,
            "column_count": len(set(header)),
            "missing_columns": sorted(REQUIRED_COLUMNS - set(header)),
            "row_count": len(rows),
            "temperature_nonmissing": temperature_count,
            "dewpoint_nonmissing": sum(
                value not in MISSING_VALUES for value in dew_points
            ),
            "first_date": min(filter(None, dates), default=None),
            "last_date": max(filter(None, dates), default=None),
            "faults": [fault for fault, applies in faults.items() if applies],
        }


def station_coverage(files, stations):
    for area, folder in get_complete_runs(files):
        area_stations = [station for station in stations if station["area"] == area]
        years = (
            get_typed_field(
                parse_json_object(files[f"{area}/{folder}/run_manifest.json"]),
                "downloaded_years",
                list,
            )
            or []
        )
        expected = {
            f"{year}/OBS_{station['source_id']}_{year}.psv"
            for station in area_stations
            for year in years
        }
        found = [
            path
            for path in files
            if path.startswith(f"{area}/{folder}/")
            and STATION_FILE_PATTERN.fullmatch(path)
        ]
        missing = sorted(
            name for name in expected if f"{area}/{folder}/{name}" not in files
        )
        weight_sum = float(sum(station["weight"] for station in area_stations))
        yield {
            "area": area,
            "run_folder": folder,
            "expected_files": len(expected),
            "found_files": len(found),
            "missing_files": missing,
            "weight_sum": weight_sum,
            "passed": not missing
            and len(found) == len(expected)
            and abs(weight_sum - 1) <= 1e-6,
        }


def parse_reading(date_text, temperature_text):
    """Return a reading's timestamp and temperature, or None if the reading is invalid."""
    text = (temperature_text or "").strip(" ")
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", date_text or "", re.ASCII):
        return None
    try:
        timestamp = datetime.strptime(date_text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    if text in MISSING_VALUES:
        return timestamp, None
    temperature = (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else math.inf
    )
    return (timestamp, temperature) if -40 <= temperature <= 50 else None


def weather_loads(files, stations):
    rows = list(station_rows(files))
    for area, folder in get_latest_runs(files).items():
        source_ids = {
            station["source_id"] for station in stations if station["area"] == area
        }
        parsed = [
            (row[3], parse_reading(*row[4:6]))
            for row in rows
            if row[1:3] == (area, folder) and row[3] in source_ids
        ]
        valid = [(source_id, *reading) for source_id, reading in parsed if reading]
        file_count = sum(
            path.startswith(f"{area}/{folder}/")
            and bool(STATION_FILE_PATTERN.fullmatch(path))
            for path in files
        )
        if (
            parse_json_object(files[f"{area}/{folder}/run_manifest.json"]).get("run_id")
            != folder
        ):
            outcome = "wrong_id"
        elif not file_count:
            outcome = "no_files"
        else:
            outcome = (
                "loaded"
                if len({reading[:2] for reading in valid}) == len(valid)
                else "repeated_reading"
            )
        hours = {
            f"{timestamp + timedelta(minutes=30):%F %H}"
            for _, timestamp, temp in valid
            if temp is not None
        }
        metrics = {
            "observation_rows": len(valid),
            "quarantine_rows": len(parsed) - len(valid),
            "station_count": len({reading[0] for reading in valid}),
            "first_ts_utc": min((reading[1] for reading in valid), default=None),
            "last_ts_utc": max((reading[1] for reading in valid), default=None),
            "composite_hours": len(hours),
        }
        yield {
            "area": area,
            "run_id": folder,
            "outcome": outcome,
            "file_count": file_count,
        } | (metrics if outcome == "loaded" else dict.fromkeys(metrics))


def loaded_observations(files, stations):
    """Return the readings from successfully loaded runs as ``weather_obs`` rows."""
    loaded_runs = {
        (run["area"], run["run_id"])
        for run in weather_loads(files, stations)
        if run["outcome"] == "loaded"
    }
    station_keys = {(station["area"], station["source_id"]) for station in stations}
    return [
        {
            "source_id": source_id,
            "date_text": date_text,
            "temperature_text": temperature,
        }
        for _, area, folder, source_id, date_text, temperature, _ in station_rows(files)
        if (area, folder) in loaded_runs and (area, source_id) in station_keys
    ]


def weather_audit(observations, stations):
    area_by_source_id = {station["source_id"]: station["area"] for station in stations}
    readings_by_area = {}
    for row in observations:
        if row["source_id"] in area_by_source_id:
            reading = parse_reading(row["date_text"], row["temperature_text"])
            readings_by_area.setdefault(area_by_source_id[row["source_id"]], []).append(
                reading and (row["source_id"], reading[0])
            )
    for area, readings in readings_by_area.items():
        valid_counts = Counter(filter(None, readings))
        yield {
            "area": area,
            "observation_rows": valid_counts.total(),
            "quarantine_rows": readings.count(None),
            "station_count": len({source_id for source_id, _ in valid_counts}),
            "first_ts_utc": min(
                (timestamp for _, timestamp in valid_counts), default=None
            ),
            "last_ts_utc": max(
                (timestamp for _, timestamp in valid_counts), default=None
            ),
            "repeated_readings": sum(count > 1 for count in valid_counts.values()),
        }
