"""Tests for reading and validating landing folders against a per-file reference, on sample and corrupt data."""

import hashlib
import json
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.errors import PythonException
from gridcrest.plans.catalog import QUERIES
from gridcrest.plans.dataset import Options
from gridcrest.sources import landing
from gridcrest.sources.landing import LandingFolder
from tests import builders
from tests.brute_force import landing as plain
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    get_partition_sizes,
    collect_tuples,
)


def test_corrupt_landing_covers_every_error_type():
    files = builders.make_corrupt_load_landing()
    for check, n_error_types in [
        (plain.check_manifests, 9),
        (plain.check_pages, 5),
        (plain.check_page_rows, 5),
    ]:
        assert len({finding[-1] for finding in check(files)}) == n_error_types
        assert not any("sound" in finding for finding in check(files))


def test_archive_round_trips_through_restore_and_read(spark, tmp_path):
    files = {
        "a/b/c/d/e.txt": "\ufeffø\r\n",
        "a/_b/.hidden": "x",
        "a b/k=v/50%.gz": "plain",
        "a/b/empty": "",
        "top": "t",
    }
    root = landing.restore_files(
        builders.make_files_df(spark, files), str(tmp_path / "with space")
    )
    assert dict(collect_tuples(LandingFolder.open(spark, root).read())) == files
    assert collect_tuples(landing.list_files(spark, root, "a/b")) == [
        ("a/b/c/d/e.txt", 7),
        ("a/b/empty", 0),
    ]


# Generate tiny files with many byte order marks, blank lines and multibyte characters.
@given(
    st.lists(st.sampled_from(["a", "ø|", "\n", "\r\n", "\r", "\ufeff"])).map("".join),
    st.integers(1, 9),
)
def test_splits_repeat_header_and_contain_each_line_once(text, split_size):
    def decode_lines(content):
        return [
            line
            for line in content.decode("utf-8-sig").replace("\r\n", "\n").split("\n")
            if line
        ]

    content = text.encode()
    splits = [
        landing._read_split(split_size, pa.BufferReader(content), start)
        for start in range(0, len(content) or 1, split_size)
    ]
    decoded_splits = [decode_lines(split) for split in splits if split is not None]
    assert decoded_splits and all(
        split[:1] == decode_lines(content)[:1] for split in decoded_splits
    )
    assert [line for split in decoded_splits for line in split[1:]] == decode_lines(
        content
    )[1:]


def test_file_checksum_uses_constant_memory(tmp_path):
    content = bytes(range(256)) * 250_000
    (tmp_path / "large").write_bytes(content)
    tracemalloc.start()
    result = landing._compute_file_checksum(
        *landing.resolve_arrow_path(tmp_path.as_uri()), "large"
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        tuple(result.values())
        == ("large", 64_000_000, hashlib.sha256(content).hexdigest())
        and peak_bytes < 4_000_000
    )


@pytest.mark.parametrize("is_awkward", [False, True])
def test_weather_audit_matches_row_level_reference(
    spark, sample_dir, tmp_path, is_awkward
):
    data_dir = (
        builders.write_tables(tmp_path, **builders.make_edge_case_tables())
        if is_awkward
        else sample_dir
    )
    inputs = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("weather_obs", "weather_stations")
    )
    assert_same_rows(
        collect_dicts(QUERIES["weather_audit"](spark, data_dir)),
        plain.weather_audit(*inputs),
    )


def test_root_listing_is_batched(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "_LISTING_BATCH_ROWS", 10)
    owners = [f"R{i}" for i in range(91)] + ["_ø", ".a b", 'c:"d"', "50%"]
    root = builders.write_files(
        tmp_path / "landing", {f"{owner}/r1/file": "x" for owner in owners}
    )
    entries_df = landing._list_top_level_entries(
        spark, root, "", str(tmp_path / "spool")
    )
    assert (
        len(entries_df.inputFiles()) == 10
        and max(get_partition_sizes(entries_df)) <= 20
    )
    assert collect_tuples(landing.list_files(spark, root)) == sorted(
        (f"{owner}/r1/file", 1) for owner in owners
    )


def test_listing_many_runs_uses_constant_memory(tmp_path):
    for i in range(20_000):
        (tmp_path / f"R1/run-{i}").mkdir(parents=True)
    tracemalloc.start()
    runs = landing._list_entries(
        fs.LocalFileSystem(),
        str(tmp_path),
        {"file_path": "R1", "is_file": False},
        False,
    )
    n_runs = sum(1 for _ in runs)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_runs == 20_000 and peak_bytes < 500_000


@pytest.mark.parametrize("recursive", [False, True])
def test_local_listing_matches_generic_filesystem_listing(tmp_path, recursive):
    root = builders.write_files(
        tmp_path, {"R1/note": "12", "R1/r1/D/page": "123", "R1/r2/.empty": ""}
    )
    (tmp_path / "R1/linked").symlink_to(tmp_path / "R1/r1")
    (tmp_path / "R1/r3").mkdir()

    def collect_entries(filesystem, base_path):
        entries = landing._list_entries(
            filesystem, base_path, {"file_path": "R1", "is_file": False}, recursive
        )
        return collect_tuples(
            entry for entry in entries if entry["is_file"] or not recursive
        )

    generic_fs = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
    assert (
        collect_entries(fs.LocalFileSystem(), root)
        == collect_entries(generic_fs, tmp_path.name)
        != []
    )


def test_landed_files_are_verified_against_first_recorded_checksums(spark, tmp_path):
    landing_dir = builders.write_files(
        tmp_path / "load", {"R1/r1/same": "1", "R1/r1/edited": "2", "R1/r1/lost": "3"}
    )
    options = Options(output_dir=f"{tmp_path}/warehouse", load_landing=landing_dir)

    def verify_files():
        report_df = QUERIES["verify_landings"](
            spark, builders.write_tables(tmp_path / "data"), options
        )
        return {
            path.removeprefix("R1/r1/"): status
            for path, status in collect_tuples(report_df, "file_path", "status")
        }

    assert set(verify_files().values()) == {"new"}
    builders.write_files(tmp_path / "load", {"R1/r1/edited": "9", "R1/r1/added": ""})
    (tmp_path / "load/R1/r1/lost").unlink()
    for added_status in ("new", "unchanged"):
        assert verify_files() == {
            "same": "unchanged",
            "edited": "changed",
            "lost": "missing",
            "added": added_status,
        }


def test_only_selected_runs_are_read(spark, tmp_path):
    folder = LandingFolder.open(
        spark, builders.write_files(tmp_path, {"R1/old/f": "1", "R1/new/f": "2"})
    )
    (tmp_path / "R1/old/f").unlink()
    selected_runs_df = make_df(
        spark, "owner string, run_folder string", [("R1", "new")]
    )
    assert collect_tuples(folder.only(selected_runs_df).read()) == [("R1/new/f", "2")]
    assert collect_tuples(folder.read().filter("file_path LIKE '%/new/%'")) == [
        ("R1/new/f", "2")
    ]


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain relative path"):
        landing.restore_files(
            builders.make_files_df(spark, {"../escaped": "x"}),
            str(tmp_path / "landing"),
        )
    assert not (tmp_path / "escaped").exists()


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingFolder.open(spark, str(tmp_path), "R1/absent")
