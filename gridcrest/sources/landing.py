"""Read landing folders, laid out as ``<owner>/<run folder>/...``, into DataFrames of ``file_path`` and ``file_text``.

Spark's batch file sources skip empty files, which here indicate a failed download. They also cannot prune files with a
join, although a load needs only a few of the landed runs. Instead, tasks list the folder, joins filter the listing, and
tasks then read only the remaining files. All parsing happens downstream, in Spark expressions.
"""

import codecs
import hashlib
import io
import json
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from gridcrest.frames import repartition_for_compute
from gridcrest.session import materialize, make_scratch_path, get_checkpoint_dir
from gridcrest.sources import filesystem
from gridcrest.sources.filesystem import qualified_uri

OWNER_EXPR = "split_part(file_path, '/', 1)"
RUN_FOLDER_EXPR = "split_part(file_path, '/', 2)"
SUBFOLDER_EXPR = "split_part(file_path, '/', 3)"
FILE_NAME_EXPR = "split_part(file_path, '/', -1)"

# Approximate split size for reading line-delimited files.
SPLIT_SIZE_BYTES = 8 * 1024**2

_ENTRY_SCHEMA = "file_path string, size_bytes bigint, is_file boolean"
_LISTING_BATCH_ROWS = 10_000
_TEXT_BATCH_BYTES = 16 * 1024**2
_CHUNK_BYTES = 1024**2


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a percent-encoded URI to a PyArrow filesystem and path that tasks can use."""
    arrow_fs, base_path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return arrow_fs, base_path.rstrip("/")


def _scan_local_dir(
    folder: str, recursive: bool
) -> Iterator[tuple[str, int | None, bool]]:
    with os.scandir(folder) as entries:
        for entry in entries:
            # A downloader may rename a partial file between the listing and the stat call.
            with suppress(FileNotFoundError):
                if entry.is_file():
                    yield entry.path, entry.stat().st_size, True
                elif entry.is_dir():
                    yield from (
                        _scan_local_dir(entry.path, recursive)
                        if recursive
                        else [(entry.path, None, False)]
                    )


def _list_entries(
    arrow_fs: fs.FileSystem, base_path: str, entry: dict, recursive: bool
) -> Iterator[dict]:
    """List a folder's entries, or return a file entry as is. Local listings are lazy; other filesystems are eager."""
    if entry["is_file"]:
        return iter([entry])
    folder = f"{base_path}/{entry['file_path']}".rstrip("/")
    if isinstance(arrow_fs, fs.LocalFileSystem):
        children = _scan_local_dir(folder, recursive)
    else:
        file_infos = arrow_fs.get_file_info(
            fs.FileSelector(folder, recursive=recursive)
        )
        children = ((info.path, info.size, info.is_file) for info in file_infos)
    return (
        dict(file_path=path[len(base_path) + 1 :], size_bytes=size, is_file=is_file)
        for path, size, is_file in children
    )


def _expand_folders(entries: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Replace each folder entry with its contents, emitted in pages. File entries pass through unchanged."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = resolve_arrow_path(uri)
        for batch in batches:
            children = (
                child
                for entry in batch.to_pylist()
                for child in _list_entries(arrow_fs, base_path, entry, recursive)
            )
            for page in batched(children, _LISTING_BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(page, batch.schema)

    return entries.mapInArrow(list_folders, _ENTRY_SCHEMA)


def _list_top_level_entries(
    spark: SparkSession, root: str, within: str, spool: str
) -> DataFrame:
    """List a folder's direct children page by page, staging each page in the ``spool`` directory."""
    # An RDD has no size estimate, which stops Spark from treating downstream DataFrames as small enough to broadcast.
    empty_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), _ENTRY_SCHEMA)
    has_pages = False
    for page_no, page in enumerate(
        batched(filesystem.children(spark, f"{root}/{within}"), _LISTING_BATCH_ROWS)
    ):
        entries = (
            dict(zip(empty_df.columns, (posixpath.join(within, name), *metadata)))
            for name, *metadata in page
        )
        filesystem.write_text(
            spark, f"{spool}/page-{page_no}.json", "\n".join(map(json.dumps, entries))
        )
        has_pages = True
    return (
        empty_df.union(spark.read.schema(_ENTRY_SCHEMA).json(spool))
        if has_pages
        else empty_df
    )


def list_files(spark: SparkSession, root: str, within: str = "") -> DataFrame:
    """Return the relative ``file_path`` and ``size_bytes`` of every file under the root or one of its subfolders.

    The root listing is paginated, and owner and run folders are each repartitioned before they are listed. No single
    task holds all owners, and an owner with many runs is spread across tasks.
    """
    if not filesystem.exists(spark, f"{root}/{within}"):
        raise FileNotFoundError(f"No landing folder at {root}/{within}")
    uri = qualified_uri(spark, root)
    with filesystem.temporary_folder(spark, get_checkpoint_dir(spark)) as spool:
        owners_df = repartition_for_compute(
            _list_top_level_entries(spark, root, within, spool), "file_path"
        )
        runs_df = repartition_for_compute(
            _expand_folders(owners_df, uri, recursive=False), "file_path"
        )
        return materialize(
            _expand_folders(runs_df, uri, recursive=True)
            .filter("is_file")
            .drop("is_file")
        )


def _read_whole_file(source: pa.NativeFile, _: int) -> bytes:
    return source.read()


def _read_split(size: int, source: pa.NativeFile, start: int) -> bytes | None:
    """Read the header and the data lines that start in a byte range, or None if no line starts in a non-first split."""
    reader = io.BufferedReader(source, 1 << 16)
    if start:
        reader.seek(start - 1)
        if not reader.readline(size).endswith(b"\n"):
            return None
    body_start = reader.tell()
    reader.seek(0)
    header = reader.readline().removeprefix(codecs.BOM_UTF8)
    while header in (b"\n", b"\r\n"):
        header = reader.readline()
    body_start = reader.seek(max(body_start, reader.tell()))
    body = (
        reader.read(start + size - body_start - 1) + reader.readline()
        if body_start < start + size
        else b""
    )
    return codecs.BOM_UTF8 + header + body


def _batch_contents(contents: Iterable[bytes | None]) -> Iterator[pa.Array]:
    buffer, buffered_bytes = [], 0
    for content in contents:
        if buffered_bytes > _TEXT_BATCH_BYTES:
            yield pa.array(buffer, pa.binary())
            buffer, buffered_bytes = [], 0
        buffer.append(content)
        buffered_bytes += len(content or b"")
    yield pa.array(buffer, pa.binary())


def _compute_file_checksum(arrow_fs: fs.FileSystem, base_path: str, path: str) -> dict:
    digest, size = hashlib.sha256(), 0
    with arrow_fs.open_input_stream(f"{base_path}/{path}", compression=None) as source:
        while chunk := source.read(_CHUNK_BYTES):
            digest.update(chunk)
            size += len(chunk)
    return {"file_path": path, "size_bytes": size, "sha256": digest.hexdigest()}


@dataclass(frozen=True)
class LandingFolder:
    """Some or all files in a landing folder. ``listing`` is a snapshot of their paths and sizes, taken on open."""

    uri: str
    listing: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, root: str, within: str = "") -> Self:
        return cls(qualified_uri(spark, root), list_files(spark, root, within))

    def only(self, folders_df: DataFrame) -> Self:
        """Filter the listing to the given ``owner`` and ``run_folder`` pairs."""
        keys_df = folders_df.selectExpr(
            "concat(owner, '/', run_folder) AS wanted_folder"
        )
        matched_df = self.listing.join(
            keys_df,
            expr("substring_index(file_path, '/', 2) = wanted_folder"),
            "left_semi",
        )
        return replace(
            self, listing=materialize(repartition_for_compute(matched_df, "file_path"))
        )

    def read(self) -> DataFrame:
        """Read the full text of each listed file, preserving its bytes even if they are not valid UTF-8.

        Filters on the path are pushed down, so they apply before any file is opened.
        """
        return self._fetch(
            self.listing.selectExpr("file_path", "0L AS start"), _read_whole_file
        )

    def pieces(self, split_size_bytes: int = SPLIT_SIZE_BYTES) -> DataFrame:
        """Read line-delimited files with a header as one row per split, so tasks can read a file in parallel.

        Each split parses as a standalone file: a byte-order mark, the header (the first non-empty line), and the data
        lines that start in its byte range. Only the longest line, rather than the whole file, has to fit in memory.
        """
        offsets_expr = f"explode(sequence(0L, greatest(size_bytes - 1, 0), {split_size_bytes})) AS start"
        splits_df = repartition_for_compute(
            self.listing.selectExpr("file_path", offsets_expr), "file_path", "start"
        )
        text_df = self._fetch(splits_df, partial(_read_split, split_size_bytes))
        # Drop nulls with explode: a plain filter would be pushed below the UDF projection and read every split twice.
        return text_df.selectExpr(
            "file_path",
            "explode(IF(file_text IS NULL, NULL, array(file_text))) AS file_text",
        )

    def digests(self) -> DataFrame:
        """Compute each file's ``size_bytes`` and ``sha256``, streaming in 1 MiB chunks to bound memory use."""
        uri = self.uri

        def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, base_path = resolve_arrow_path(uri)
            for batch in filter(len, batches):
                paths = batch["file_path"].to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [
                        _compute_file_checksum(arrow_fs, base_path, path)
                        for path in paths
                    ]
                )

        return self.listing.mapInArrow(
            hash_files, "file_path string, size_bytes bigint, sha256 string"
        )

    def _fetch(
        self,
        splits_df: DataFrame,
        read_fn: Callable[[pa.NativeFile, int], bytes | None],
    ) -> DataFrame:
        uri = self.uri

        @arrow_udf("binary")
        def read_bytes(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            arrow_fs, base_path = resolve_arrow_path(uri)

            def read_content(path: str, start: int) -> bytes | None:
                with arrow_fs.open_input_file(f"{base_path}/{path}") as source:
                    return read_fn(source, start)

            for paths, offsets in batches:
                yield from _batch_contents(
                    map(read_content, paths.to_pylist(), offsets.to_pylist())
                )

        return splits_df.select(
            "file_path",
            read_bytes("file_path", "start").cast("string").alias("file_text"),
        )


def restore_files(archive_df: DataFrame, root: str | None = None) -> str:
    """Extract an archive table of ``file_path`` and ``file_text`` into a landing folder and return the folder's path.

    Each file is written to a sibling staging directory and then moved into place, so streaming readers and retried
    tasks never see a partial file. ``root`` defaults to a new path in the session's shared scratch directory.
    """
    spark = archive_df.sparkSession
    root = root or make_scratch_path(spark, "landing")
    uri = qualified_uri(spark, root)
    arrow_fs, base_path = resolve_arrow_path(uri)
    staging_dir = f"{base_path}.incoming"
    arrow_fs.create_dir(base_path)
    arrow_fs.create_dir(staging_dir)

    def extract_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, _ = resolve_arrow_path(uri)
        for batch in batches:
            for path, text in zip(batch["file_path"].to_pylist(), batch["file_text"]):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(
                        f"Archived path is not a plain relative path: {path!r}"
                    )
                temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
                with target_fs.open_output_stream(temp_path, compression=None) as sink:
                    sink.write(text.as_buffer())
                target_fs.create_dir(posixpath.dirname(f"{base_path}/{path}"))
                target_fs.move(temp_path, f"{base_path}/{path}")
            yield batch.select(["file_path"])

    extracted_df = archive_df.select("file_path", "file_text").mapInArrow(
        extract_files, "file_path string"
    )
    extracted_df.write.format("noop").mode("append").save()
    return root


def list_run_folders(files_df: DataFrame) -> DataFrame:
    """Return the distinct ``owner`` and ``run_folder`` pairs that contain at least one file."""
    run_files_df = files_df.filter("file_path LIKE '%/%/%'")
    return run_files_df.selectExpr(
        f"{OWNER_EXPR} AS owner", f"{RUN_FOLDER_EXPR} AS run_folder"
    ).distinct()
