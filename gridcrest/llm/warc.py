"""Derive a metadata record and a plain-text conversion record from each response in a WARC archive (ISO 28500)."""

import base64
import codecs
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridcrest.llm import dom
from gridcrest.llm.arrays import Batches, map_batches, runs, slice_batches
from gridcrest.sources.tables import empty_table

DERIVATIVE_SCHEMA = """
    warc_type string, record_id string, refers_to string, target_uri string, block_digest string,
    source_payload_digest string, problem string, record binary"""

Headers = list[tuple[str, str]]

# A payload that decompresses to more than this is treated as a decompression bomb.
MAX_DECOMPRESSED_BYTES = 256 << 20

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 32 << 20
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_METADATA_TAG_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)|(script|style|title)(?=[\s>])[^>]*+(?<!/)>?(.*?)(?:</\1\s*>|\Z)
    |(a|img|link|meta)(\s{dom.ATTRIBUTES_PATTERN}))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body. Folded header lines are joined."""
    head, *rest = _BLANK_LINE.split(message, maxsplit=1)
    start_line, *lines = re.split(
        r"\r?\n", re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="backslashreplace"))
    )
    fields = (line.partition(":") for line in lines if line)
    return (
        start_line,
        [(name.strip(), value.strip()) for name, _, value in fields],
        b"".join(rest),
    )


def _headers_to_dict(headers: Headers) -> dict[str, str]:
    return {name.lower(): value for name, value in headers}


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _is_digest_valid(expected: str | None, data: bytes) -> bool:
    """Check a base16 or base32 digest against the data. A missing digest or an unknown algorithm counts as valid."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        if size < 0:
            raise ValueError("A chunk has a negative size.")
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)


def _decompress(body: bytes) -> bytes:
    """Decompress zlib, raw deflate or gzip data, including multi-member gzip."""
    has_header = (
        body.startswith(_GZIP_MAGIC)
        or int.from_bytes(body[:2]) % 31 == 0
        and body[0] % 16 == 8
    )
    members = []
    remaining_bytes = MAX_DECOMPRESSED_BYTES
    while not members or body.startswith(_GZIP_MAGIC):
        decompressor = zlib.decompressobj(
            32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
        )
        members.append(decompressor.decompress(body, remaining_bytes + 1))
        body = decompressor.unused_data
        remaining_bytes = remaining_bytes - len(members[-1])
        if remaining_bytes < 0 or not decompressor.eof:
            raise ValueError("The payload breaks off, or inflates beyond all reason.")
    return b"".join(members)


def _decode_payload(body: bytes, http_fields: dict[str, str]) -> str:
    """Decode the payload to text. Raises ``ValueError`` or ``zlib.error`` on invalid transfer or content encoding."""
    if "chunked" in http_fields.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if body and http_fields.get("content-encoding", "").lower() not in ("", "identity"):
        body = _decompress(body)
    charset_match = _CHARSET.search(
        http_fields.get("content-type", "").encode()
    ) or _CHARSET.search(body, 0, 1024)
    charset = (
        charset_match[1].decode()
        if charset_match and not body.startswith(codecs.BOM_UTF8)
        else "utf-8-sig"
    )
    try:
        return body.decode(charset, "replace")
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _extract_page_metadata(html: str) -> dict:
    """Extract a page's title, meta tags and outgoing links."""
    metadata = {"Title": None, "Metas": [], "Links": []}
    for element, content, tag, raw_attributes in _METADATA_TAG_PATTERN.findall(html):
        attributes = dom.parse_attributes(raw_attributes)
        if element.lower() == "title" and metadata["Title"] is None:
            metadata["Title"] = " ".join(dom.decode_references(content).split())
        elif tag.lower() == "meta":
            metadata["Metas"].append(attributes)
        elif url := attributes.get("href") or attributes.get("src"):
            metadata["Links"].append({"tag": tag.lower(), "url": url})
    return metadata


def _serialize_record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _build_derivative_records(record: bytes) -> Iterator[tuple]:
    version, warc_headers, rest = split_message(record)
    warc_fields = _headers_to_dict(warc_headers)
    length = warc_fields.get("content-length", "")
    source_id = warc_fields.get("warc-record-id")
    if not (
        version.startswith("WARC/")
        and re.fullmatch("[0-9]{1,18}", length)
        and source_id
    ):
        yield None, None, source_id, warc_fields.get(
            "warc-target-uri"
        ), None, None, "unreadable", None
        return
    if warc_fields.get("warc-type") != "response":
        return
    block = rest[: int(length)]
    status, http_headers, body = (
        split_message(block) if block.startswith(b"HTTP/") else (None, [], block)
    )
    http_fields = _headers_to_dict(http_headers)
    media_type = (
        http_fields.get("content-type", "text/html")
        if status
        else warc_fields.get("content-type", "")
    ).lower()
    payload_digest = warc_fields.get("warc-payload-digest") or digest(body)

    problem, page = None, None
    if "html" in media_type or media_type.startswith("text/"):
        try:
            page = _decode_payload(body, http_fields)
        except (ValueError, zlib.error):
            problem = "undecodable"
    if len(block) < int(length):
        problem = "truncated"
    elif not (
        _is_digest_valid(warc_fields.get("warc-block-digest"), block)
        and _is_digest_valid(payload_digest, body)
    ):
        problem = "digest_mismatch"

    is_html = page is not None and "html" in media_type
    metadata = {
        "WARC-Headers": warc_headers,
        "HTTP-Status": status,
        "HTTP-Headers": http_headers,
        "Payload-Length": len(body),
        "Payload-Digest": payload_digest,
        "Problem": problem,
        "HTML": _extract_page_metadata(page) if is_html else None,
    }
    contents = {
        "metadata": ("application/json", json.dumps(metadata, ensure_ascii=False))
    }
    if page is not None:
        contents["conversion"] = "text/plain; charset=utf-8", (
            dom.extract_visible_text(page) if is_html else page
        )
    ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {payload_digest} {warc_type}').urn}>"
        for warc_type in contents
    }
    for warc_type, (content_type, text) in contents.items():
        content = text.encode(errors="replace")
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": warc_fields.get("warc-target-uri"),
            "WARC-Block-Digest": digest(content),
        }
        extra_headers = {
            "WARC-Date": warc_fields.get("warc-date"),
            "WARC-Concurrent-To": (
                ids.get("conversion") if warc_type == "metadata" else None
            ),
            "Content-Type": content_type,
        }
        yield *headers.values(), payload_digest, problem, _serialize_record(
            headers | extra_headers, content
        )


def _derive_partition(batches: Batches) -> Iterator[dict]:
    column_names = [field.split()[0] for field in DERIVATIVE_SCHEMA.split(",")]
    for batch in slice_batches(batches, "record"):
        if rows := [
            row
            for record in batch["record"].to_pylist()
            for row in _build_derivative_records(record or b"")
        ]:
            yield dict(zip(column_names, zip(*rows)))


def derive_records(records: DataFrame) -> DataFrame:
    """Convert the complete WARC records in the ``record`` column to ``DERIVATIVE_SCHEMA`` rows, without a shuffle.

    Each response produces a ``metadata`` record: JSON with all its WARC and HTTP headers in order, its digests, title
    and links. An HTML or text response also produces a ``conversion`` record with its visible text. Both reference the
    response, and the metadata record references the conversion record. Record IDs are hashes of the source's ID and
    digest, so retries and duplicate rows produce identical bytes. Other record types and other columns are ignored.

    The ``problem`` column flags responses that are ``truncated``, ``undecodable`` or have a ``digest_mismatch``. A null
    or malformed record produces one row with the problem ``unreadable`` and a null record. Payloads are read in full,
    but any that decompress to more than ``MAX_DECOMPRESSED_BYTES`` are undecodable. Empty input produces no rows.
    """
    return map_batches(
        records.selectExpr("binary(record) AS record"),
        _derive_partition,
        DERIVATIVE_SCHEMA,
    )


def _read_records(stream: io.BufferedReader) -> Iterator[bytes | None]:
    """Yield the records of a plain or gzipped archive. On truncated or corrupt gzip data, yield ``None`` and stop."""
    try:
        with stream:
            yield from _split_records(
                gzip.open(stream) if stream.peek().startswith(_GZIP_MAGIC) else stream
            )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _split_records(stream: io.BufferedIOBase) -> Iterator[bytes]:
    """Split a stream into records by Content-Length. Any text between records is yielded as an unreadable record."""
    lines = []
    for line in stream:
        if line.strip():
            lines.append(line)
        elif lines:
            head, lines = b"".join([*lines, line]), []
            length_match = re.search(
                rb"^content-length:[ \t]*([0-9]{1,10})\s",
                head,
                re.IGNORECASE | re.MULTILINE,
            )
            block = stream.read(int(length_match[1])) if length_match else b""
            yield head + block + (
                b"\r\n\r\n"
                if length_match and len(block) == int(length_match[1])
                else b""
            )
    if lines:
        yield b"".join(lines)


class _ChunkedStream(io.RawIOBase):
    """A read-only file-like object over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._unread or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._unread = chunk[:size], chunk[size:]
        return size


def _read_raw_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read files as ``path``, ``size`` and binary ``line`` rows, keeping each file in order and in one partition.

    A scan takes its split size from the session that defined it, so this scan is defined in a separate session.
    """
    files = spark.read.load(directory, "binaryFile", recursiveFileLookup=True)
    [split_bytes] = files.selectExpr(f"greatest(max(length), {_TASK_BYTES})").first()
    no_split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.minPartitionNum": "1",
    }
    scan_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | no_split_conf
    ).items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    # Hadoop's gzip codec would fail the job on a corrupt member, so gzip files are passed through still compressed. The
    # option name differs between Hadoop builds.
    codec_options = {
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION: ".gz",
    }
    lines = scan_session.read.options(**codec_options).text(
        directory, lineSep="\n", recursiveFileLookup=True
    )
    # The union binds the result to the caller's session.
    return empty_table(spark, "path string, size bigint, line binary").union(
        lines.selectExpr("_metadata.file_path", "_metadata.file_size", "binary(value)")
    )


def _split_batches_by_file(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains lines from a single file."""
    for batch in slice_batches(batches, "line"):
        yield from map(
            batch.slice, *runs(batch["path"].dictionary_encode().indices.to_numpy())
        )


def _reassemble_file_bytes(file_batches: Batches) -> Iterator[bytes]:
    """Reassemble a file's bytes from its lines, using the file size to detect a trailing line feed."""
    separator, n_bytes = b"", 0
    for batch in file_batches:
        chunk = separator + b"\n".join(batch["line"].to_numpy(zero_copy_only=False))
        separator = b"\n"
        n_bytes = n_bytes + len(chunk)
        file_size = batch["size"][0].as_py()
        yield chunk
    if n_bytes != file_size:
        yield separator


def _extract_file_records(batches: Batches) -> Iterator[dict]:
    for path, file_batches in groupby(
        _split_batches_by_file(batches), lambda batch: batch["path"][0].as_py()
    ):
        buffer, buffered_bytes = [], 0
        for record in _read_records(
            io.BufferedReader(
                _ChunkedStream(_reassemble_file_bytes(file_batches)), 1 << 16
            )
        ):
            if buffered_bytes > _BATCH_BYTES:
                yield {"path": [path] * len(buffer), "record": buffer}
                buffer, buffered_bytes = [], 0
            buffer.append(record)
            buffered_bytes += len(record or b"")
        yield {"path": [path] * len(buffer), "record": buffer}


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Read the plain or gzipped archives under a directory into ``path`` (a URI) and ``record``, one row per record.

    Spark's built-in reader streams each file through a single task that buffers only a few records at a time, so files
    can be of any size and on any filesystem Spark supports. Empty files and empty directories produce no rows.
    """
    return map_batches(
        _read_raw_lines(spark, directory),
        _extract_file_records,
        "path string, record binary",
    )


def write_archives(derivatives: DataFrame, directory: str) -> None:
    """Write the output of :func:`derive_records` to a new directory as gzipped archives, partitioned by record type."""
    lines = derivatives.filter("record IS NOT NULL").selectExpr(
        "warc_type", "string(substr(record, 1, length(record) - 2)) AS value"
    )
    lines.write.partitionBy("warc_type").text(
        directory, compression="gzip", lineSep="\r\n"
    )
