"""Find and remove exact repeated passages using a suffix array partitioned by content.

A window is any ``min_length``-byte substring of a document, and its anchor (minimizer) is its substring with the
smallest hash. Equal windows have equal anchors, so the suffix array splits into independent partitions, one per anchor.
Consecutive windows that share an anchor form a segment, which is stored once for all of them.

1. Shuffle only the anchors, as packed hashes, to find those that occur more than once. This filters out most text.
2. Extract and deduplicate the segments of those anchors. A hot anchor, one with very many distinct segments, is split
   without changing the result: each of its windows becomes a segment and is its own anchor.
3. In each task, sort the suffixes of the distinct segments and scan the LCP intervals for maximal repeats.
4. Join each repeat to all occurrences of its segments.
5. To list full passages, chain those repeats along their documents, from the start of one to the end of another.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length, xxhash64

from gridcrest.frames import group_and_aggregate, lookup_join, union_by_name
from gridcrest.llm import passages, suffix_array
from gridcrest.llm.arrays import (
    Batches,
    expand_counts,
    search_sorted,
    map_batches,
    run_heads,
    runs,
    slice_batches,
)
from gridcrest.llm.corpus import (
    Workspace,
    broadcast_if_small,
    hot_key_join,
    select_keyed_texts,
    stored,
)
from gridcrest.session import get_parallelism

_DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Long documents are processed in overlapping parts of this many windows.
_PART_BYTES = 1 << 20
_POSITION_MASK = np.uint64(2 * _PART_BYTES - 1)
_TEXT_BYTES_PER_TASK = 128 << 20
_BUCKETS_PER_TASK = 8

# Each pass aggregates its series in chunks of roughly this many per task.
_SERIES_PER_TASK = 1 << 20

# Short parts are hashed together, in batches small enough for the working arrays to fit in the CPU cache.
_HASHED_BYTES = 1 << 15

# One occurrence of an anchor. The first occurrence in a map-side batch is the leader, and its ``variants`` is the
# anchor's number of distinct segments in that batch, or 0 if the anchor occurs only once there. Later occurrences are
# marked with _FOLLOWER.
_ANCHOR_ENTRY_DTYPE = np.dtype(
    [("key", "<u4"), ("start", "<i4"), ("doc_id", "<i8"), ("variants", "<i4")]
)
_FOLLOWER = -1


class Segments(NamedTuple):
    part: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def _segment_concatenated(
    contents: list[bytes], first_part: int, min_length: int
) -> Segments:
    """Segment several parts as one concatenated string, dropping windows that cross a part boundary."""
    content = b"".join(contents)
    boundaries = np.cumsum([0, *map(len, contents)])
    anchor_length = 8 * max(min_length // 16, 1)
    words = np.ndarray(len(content) - 7, "<u8", content, strides=1).copy()
    hashes = np.zeros(len(content) - anchor_length + 1, np.uint64)
    for offset in range(0, anchor_length, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    min_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, min_length - anchor_length + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    is_start = run_heads(min_hashes)
    limits = boundaries[1:] - min_length + 1
    is_start[boundaries[:-1]] = is_start[limits[:-1]] = True
    start = np.flatnonzero(is_start)
    part = np.searchsorted(boundaries[1:], start, "right")
    windows = np.diff(start, append=len(is_start))
    in_bounds = start < limits[part]
    part = part[in_bounds]
    start = start[in_bounds]
    windows = windows[in_bounds]
    prefix_sums = np.cumsum(hashes)
    digest = (
        prefix_sums[start + windows + width - 2] - prefix_sums[start] + hashes[start]
    )
    anchor = hashes[min_hashes[start] & _POSITION_MASK].view(np.int64)
    return Segments(
        part + first_part, start - boundaries[part], windows, anchor, digest
    )


def split_into_segments(contents: list[bytes], min_length: int) -> Segments:
    """Split each part's windows into runs that share an anchor. An anchor is about half a window long."""
    groups = zip(
        *runs(np.cumsum([len(content) for content in contents]) // _HASHED_BYTES)
    )
    segments = [
        _segment_concatenated(contents[first : first + count], first, min_length)
        for first, count in groups
    ]
    return Segments(*map(np.concatenate, zip(*segments)))


def _compute_anchor_labels(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each anchor's bucket (high 32 bits) and key (low 32 bits) into a label. Collisions only add work."""
    return (anchors >> 32) % buckets << 32 | anchors & 0xFFFFFFFF


def _bucket_anchors(batches: Batches, min_length: int, buckets: int) -> Iterator[dict]:
    """Pack anchor entries by bucket. Followers are already known to repeat, so they are distributed round-robin."""
    for batch in slice_batches(batches, "content", 8 << 20):
        segments = split_into_segments(batch["content"].to_pylist(), min_length)
        labels = _compute_anchor_labels(segments.anchor, buckets)
        order = np.argsort(labels)
        run_starts, counts = runs(labels[order])
        ranks = np.repeat(np.arange(len(run_starts), dtype=np.uint64), counts)
        variants = np.add.reduceat(
            run_heads(np.sort(ranks << 32 | segments.digest[order] >> 32)), run_starts
        )
        leaders = np.minimum.reduceat(order, run_starts)

        entries = np.zeros(len(labels), _ANCHOR_ENTRY_DTYPE)
        entries["doc_id"] = batch["doc_id"].to_numpy()[segments.part]
        entries["start"] = batch["base"].to_numpy()[segments.part] + segments.start
        entries["variants"] = _FOLLOWER
        entries["variants"][leaders], entries["key"][leaders] = (
            variants * (counts > 1),
            labels[leaders],
        )
        bucket = np.arange(len(labels)) % buckets
        bucket[leaders] = labels[leaders] >> 32
        order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
        run_starts = runs(bucket[order])[0]
        packed = [
            chunk.tobytes() for chunk in np.split(entries.take(order), run_starts[1:])
        ]
        yield {"bucket": bucket[order[run_starts]], "entries": packed}


def _find_repeated_anchors(
    parts: DataFrame, min_length: int, buckets: int, skew_threshold: int
) -> DataFrame:
    """Return ``doc_id`` and ``start`` of each segment whose anchor occurs more than once. For each anchor that may have
    more than ``skew_threshold`` distinct segments, one row also carries its ``label``.
    """

    def filter_repeated(bucket, group):
        entries = np.frombuffer(
            b"".join(group["entries"].to_pylist()), _ANCHOR_ENTRY_DTYPE
        )
        leaders = np.flatnonzero(entries["variants"] != _FOLLOWER)
        leaders = leaders[np.argsort(entries["key"][leaders])]
        run_starts, counts = runs(entries["key"][leaders])
        is_repeated = entries["variants"] != 0
        is_repeated[leaders] |= np.repeat(counts > 1, counts)
        variants = np.zeros(len(entries), np.int64)
        variants[leaders[run_starts]] = np.add.reduceat(
            np.maximum(entries["variants"][leaders], 1), run_starts
        )
        repeated = entries[is_repeated]
        within_threshold = variants[is_repeated] <= skew_threshold
        return pa.table(
            {
                "doc_id": repeated["doc_id"].copy(),
                "start": repeated["start"].copy(),
                "label": pa.array(
                    bucket[0].as_py() << 32 | repeated["key"].astype(np.int64),
                    mask=within_threshold,
                ),
            }
        )

    # Sort so that a retried task picks the same leaders regardless of input order.
    ordered = parts.sortWithinPartitions("doc_id", "base", "doc_key").drop("doc_key")
    packed = map_batches(
        ordered, _bucket_anchors, "bucket int, entries binary", min_length, buckets
    )
    # Assign buckets round-robin, because hash partitioning so few would give some tasks twice their share.
    partitioned = packed.repartitionById(buckets // _BUCKETS_PER_TASK, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        filter_repeated, "doc_id bigint, start int, label bigint"
    )


def _extract_segments(batches: Batches, min_length: int) -> Iterator[dict]:
    """Yield the segments of each part whose start positions are listed in ``wanted``."""
    for batch in slice_batches(batches, "content", 1 << 18):
        contents, wanted = batch["content"].to_pylist(), batch["wanted"]
        segments = split_into_segments(contents, min_length)
        positions = batch["base"].to_numpy()[segments.part] + segments.start
        keys = (
            np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy()) << 32
            | wanted.flatten().to_numpy()
        )
        selected = search_sorted(np.sort(keys), segments.part << 32 | positions)[1]
        part, start, windows, anchor, _ = (column[selected] for column in segments)
        slices = zip(
            part.tolist(), start.tolist(), (start + windows + min_length - 1).tolist()
        )
        yield {
            "doc_key": batch["doc_key"].take(part),
            "start": positions[selected],
            "anchor": anchor,
            "segment": [contents[index][begin:end] for index, begin, end in slices],
        }


def _split_hot_anchors(
    segments: DataFrame, hot_labels: DataFrame, min_length: int, buckets: int
) -> DataFrame:
    """Explode each segment whose anchor label is in ``hot_labels`` into its windows, each acting as its own anchor."""
    label = f"shiftleft(pmod(shiftright(anchor, 32), {buckets}), 32) | (anchor & {0xFFFFFFFF}) AS label"
    marked = lookup_join(
        segments.selectExpr("*", label),
        hot_labels.selectExpr("*", "true AS split"),
        ["label"],
        "left",
    )
    shifts = (
        f"explode(sequence(0, IF(split, length(segment) - {min_length}, 0))) AS shift"
    )
    window = f"substr(segment, shift + 1, {min_length})"
    return marked.selectExpr("*", shifts).selectExpr(
        "doc_key",
        "start + shift AS start",
        f"IF(split, xxhash64(0, {window}), anchor) AS anchor",
        f"IF(split, {window}, segment) AS segment",
    )


def _split_into_parts(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts of at least ``min_length`` bytes into overlapping parts, each with ``content`` and offset ``base``."""
    long_enough = texts.filter(
        f"doc_key.doc_id IS NOT NULL AND octet_length(text) >= {min_length}"
    )
    bases = f"explode(sequence(0, octet_length(text) - {min_length}, {_PART_BYTES})) AS base"
    return long_enough.selectExpr(
        "doc_key", "binary(text) AS content", bases
    ).selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "base",
        f"substr(content, base + 1, {_PART_BYTES + min_length - 1}) AS content",
    )


def _find_candidate_segments(
    texts: DataFrame,
    search_texts: DataFrame,
    min_length: int,
    skew_threshold: int,
    workspace: Workspace,
) -> DataFrame:
    """Find segments that may contain a repeated window: ``doc_key``, ``start``, ``anchor``, ``segment`` and its hash.

    ``search_texts`` is the subset of ``texts`` to search. It may be expensive to compute, so it is read only once.
    """
    if not 8 <= min_length <= 4096:
        raise ValueError("The length of a repeat must be from 8 to 4096 bytes.")
    [n_bytes] = texts.agg(F.sum(octet_length("text"))).first()
    buckets = _BUCKETS_PER_TASK * max(
        (n_bytes or 0) // _TEXT_BYTES_PER_TASK, get_parallelism(texts.sparkSession)
    )

    hits = workspace.table(
        _find_repeated_anchors(
            _split_into_parts(search_texts, min_length),
            min_length,
            buckets,
            skew_threshold,
        )
    )
    hot_labels = workspace.table(hits.select("label").dropna())
    wanted = group_and_aggregate(
        hits,
        ["doc_id", f"start - start % {_PART_BYTES} AS base"],
        "collect_set(start) AS wanted",
    )
    schema = f"doc_key {_DOC_KEY_TYPE}, start int, anchor bigint, segment binary"
    parts = _split_into_parts(texts, min_length).join(wanted, ["doc_id", "base"])
    segments = workspace.table(
        map_batches(parts, _extract_segments, schema, min_length)
    )
    return _split_hot_anchors(segments, hot_labels, min_length, buckets).withColumn(
        "segment_hash", xxhash64("segment")
    )


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into small batches so that no anchor spans two batches."""
    pending = []
    for batch in slice_batches(batches, "segment", 1 << 19):
        batch = pa.concat_batches([*pending, batch])
        last_run_start = runs(batch["anchor"].to_numpy())[0][-1]
        if last_run_start:
            yield batch.slice(0, last_run_start)
        pending = [batch.slice(last_run_start)]
    yield from pending


def _scan(batches: Batches, min_length: int) -> Iterator[dict]:
    """Yield a row for each maximal repeat and each distinct segment that contains it."""
    for batch in _rebatch_by_anchor(batches):
        names = "anchor", "segment_hash", "copies", "segment_first_id"
        anchor, segment_hash, copies, first_id = (
            batch[name].to_numpy() for name in names
        )
        segments = batch["segment"].to_numpy(zero_copy_only=False)
        sizes = np.fromiter(map(len, segments), np.int64)
        anchor_counts = runs(anchor)[1]
        # If an anchor has only one segment, each later suffix is always preceded by the same byte, so none of them can
        # start a maximal repeat.
        suffix_counts = np.where(
            np.repeat(anchor_counts > 1, anchor_counts),
            sizes - min_length + 1,
            copies > 1,
        )
        if not suffix_counts.any():
            continue
        suffixes = suffix_array.build_suffix_array(segments, suffix_counts)
        first, end, length = suffix_array.find_repeat_groups(
            suffixes, copies, min_length
        ).T
        group, rank = expand_counts(end - first)
        member = suffixes.string[first[group] + rank]
        group_starts = np.flatnonzero(rank == 0)
        yield {
            "anchor": anchor[member],
            "segment_hash": segment_hash[member],
            "copies": copies[member],
            "segment_first_id": first_id[member],
            "segment_length": sizes[member],
            "offset": suffixes.offset[first[group] + rank],
            "length": length[group],
            "repeat_id": (
                segment_hash[suffixes.string[first]]
                ^ (suffixes.offset[first] << 16 | length)
            )[group],
            "first_doc_id": np.minimum.reduceat(first_id[member], group_starts)[group],
            "n_occurrences": np.add.reduceat(copies[member], group_starts)[group],
        }


def _repeat_members(occurrences: DataFrame, min_length: int) -> DataFrame:
    segments = group_and_aggregate(
        occurrences,
        ["anchor", "segment"],
        "count(*) AS copies",
        "min(doc_key.doc_id) AS segment_first_id",
    )
    ordered = segments.repartition("anchor").sortWithinPartitions("anchor")
    schema = """
        anchor bigint, segment_hash bigint, copies bigint, segment_first_id bigint, segment_length int, offset int,
        length int, repeat_id bigint, first_doc_id bigint, n_occurrences bigint"""
    return map_batches(
        ordered.withColumn("segment_hash", xxhash64("segment")),
        _scan,
        schema,
        min_length,
    )


def _resolve_positions(occurrences: DataFrame, members: DataFrame) -> DataFrame:
    joined = hot_key_join(
        occurrences.drop("segment"), members, ["anchor", "segment_hash"], "copies"
    )
    return joined.withColumn("start", expr("start + offset"))


def _extend_batch_series(batch: pa.RecordBatch, min_length: int) -> Iterator[tuple]:
    """Extend each text's ``series``. On the first pass, the series are built from ``starts``."""
    for index, row in enumerate(batch.to_pylist()):
        content = row["content"]
        for series in row.get("series") or passages.build_initial_series(
            content, row["starts"], min_length
        ):
            for extended, digest in passages.extend_series(
                content, row["ends"], series
            ):
                yield index, *extended, digest, *(
                    passages.get_common_byte(content, extended, offset)
                    for offset in (-1, extended.length)
                )


def _extend_partition_series(batches: Batches, min_length: int) -> Iterator[dict]:
    names = *passages.OccurrenceSeries._fields, "digest", "byte_before", "byte_after"
    for batch in slice_batches(batches, "content"):
        for chunk in batched(_extend_batch_series(batch, min_length), 1 << 16):
            indices, *columns = map(list, zip(*chunk))
            yield {
                name: batch[name].take(indices) for name in ("doc_key", "copies")
            } | dict(zip(names, columns))


def _filter_repeated_series(spans: DataFrame) -> Iterator[DataFrame]:
    """Yield materialized tables of series whose string repeats, is left-maximal, and is right-maximal or extendable.

    Strings are counted one chunk at a time, partitioned by digest, so their shuffle data is never all on disk at once.
    """
    varies = "min({0}) < greatest(max({0}), 0) AS {0}_varies".format
    aggregates = (
        "count(*) AS n_series",
        "sum(copies * n_places) AS n_occurrences",
        "min(doc_key.doc_id) AS first_doc_id",
    )
    n_chunks = 1 + spans.count() // (
        _SERIES_PER_TASK * get_parallelism(spans.sparkSession)
    )
    for chunk_id in range(n_chunks):
        chunk = spans.filter(f"pmod(xxhash64(digest), {n_chunks}) = {chunk_id}")
        stats = group_and_aggregate(
            chunk, ["digest"], *aggregates, varies("byte_before"), varies("byte_after")
        )
        with Workspace() as workspace:
            repeated = workspace.table(
                stats.filter("n_occurrences > 1 AND byte_before_varies")
            )
            matched = hot_key_join(chunk, repeated, ["digest"], "n_series").filter(
                "byte_after_varies OR stride > 0"
            )
            repeat_columns = (
                "xxhash64(digest) AS repeat_id",
                "n_occurrences",
                "first_doc_id",
                "byte_after_varies",
            )
            result = stored(
                matched.selectExpr(
                    "doc_key",
                    "copies",
                    *passages.OccurrenceSeries._fields,
                    *repeat_columns,
                )
            )
        yield result


def _find_full_text_repeats(
    texts: DataFrame, pieces: DataFrame, min_length: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield the series of repeats that are maximal in full texts, given ``pieces`` that are maximal within segments.

    Each such repeat runs from the start of a piece to the end of a piece. Whether a piece starts or ends at a window
    depends only on that window's bytes, so all occurrences of a string are tested in the same pass. Each pass extends a
    start to more ends, as long as its string still repeats and is left-maximal. Most candidate strings in a pass are
    rejected and are deleted from disk before the next pass.
    """
    ends = group_and_aggregate(
        pieces, ["doc_key"], "sort_array(collect_set(start + length)) AS ends"
    )
    contents = group_and_aggregate(
        texts, ["doc_key"], "count(*) AS copies", "binary(first(text)) AS content"
    )
    contents = workspace.table(contents.join(ends, "doc_key"))
    schema = f"""
        doc_key {_DOC_KEY_TYPE}, copies bigint, start int, step int, n_places int, length int, reach int, stride bigint,
        digest binary, byte_before int, byte_after int"""
    frontier = pieces
    collect_expr = "collect_set(start) AS starts"
    while True:
        pending = contents.join(
            group_and_aggregate(frontier, ["doc_key"], collect_expr), "doc_key"
        )
        with Workspace() as pass_workspace:
            repeated = union_by_name(
                *_filter_repeated_series(
                    pass_workspace.table(
                        map_batches(
                            pending, _extend_partition_series, schema, min_length
                        )
                    )
                )
            )
        yield repeated.filter("byte_after_varies")
        frontier = repeated.filter("stride > 0")
        collect_expr = f"collect_list(array({', '.join(passages.OccurrenceSeries._fields)})) AS series"
        if frontier.isEmpty():
            return


def find_repeat_series(
    docs: DataFrame, min_length: int = 50, skew_threshold: int = 4096
) -> DataFrame:
    """Find all occurrences of every maximal repeat of at least ``min_length`` UTF-8 bytes, within or across documents.

    Returns ``repeat_id``, ``length``, ``n_occurrences`` and ``first_doc_id``, plus the repeat's positions: it occurs
    ``n_places`` times in ``doc_id``, beginning at ``start`` and ``step`` bytes apart. This keeps the row count for
    periodic text linear rather than quadratic in its length. A passage is reported once at its full length, and a
    substring of it only if that substring has additional occurrences. Large clusters of near duplicates contain very
    many such substrings.

    ``skew_threshold`` is the number of distinct segments above which an anchor is split; it does not affect the result.
    Rows with a null id or text are skipped, and a duplicate row counts as a repeat of its original. Texts are never
    truncated and other columns are ignored. Empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    with Workspace() as workspace:
        occurrences = _find_candidate_segments(
            texts, texts, min_length, skew_threshold, workspace
        )
        positions = _resolve_positions(
            occurrences, workspace.table(_repeat_members(occurrences, min_length))
        )
        pieces = workspace.table(positions.select("doc_key", "start", "length"))
        series = union_by_name(
            *_find_full_text_repeats(texts, pieces, min_length, workspace)
        )
    exploded = series.selectExpr("*", "explode(sequence(1, copies))")
    position_columns = (
        "doc_key.doc_id",
        "start",
        "IF(n_places > 1, step, 0) AS step",
        "n_places",
    )
    return exploded.selectExpr(
        "repeat_id", "length", "n_occurrences", "first_doc_id", *position_columns
    )


def explode_occurrences(series: DataFrame) -> DataFrame:
    """Explode the output of :func:`find_repeat_series` into one row per occurrence, each with its own ``start``."""
    starts = "explode(sequence(start, start + (n_places - 1) * step, step)) AS start"
    return series.selectExpr("* EXCEPT (start, step, n_places)", starts)


def find_maximal_repeats(
    docs: DataFrame, min_length: int = 50, skew_threshold: int = 4096
) -> DataFrame:
    """Like :func:`find_repeat_series`, with the same edge-case handling, but return one row per occurrence."""
    return explode_occurrences(find_repeat_series(docs, min_length, skew_threshold))


def _find_duplicate_documents(
    texts: DataFrame, min_length: int, workspace: Workspace
) -> DataFrame:
    """Return ``doc_key`` and ``n_bytes`` of documents identical to an earlier one. These are removed in full and
    contribute no new windows."""
    digests = texts.filter(f"octet_length(text) >= {min_length}").selectExpr(
        "doc_key",
        "unhex(sha2(text, 256)) AS digest",
        "bigint(octet_length(text)) AS n_bytes",
    )
    digests = workspace.table(digests)
    groups = group_and_aggregate(
        digests, ["digest"], "min(doc_key.doc_id) AS first_doc_id", "count(*) AS copies"
    )
    joined = hot_key_join(
        digests, workspace.table(groups.filter("copies > 1")), ["digest"], "copies"
    )
    return workspace.table(
        joined.filter("doc_key.doc_id > first_doc_id")
        .select("doc_key", "n_bytes")
        .distinct()
    )


def _remove_spans(batches: Batches) -> Iterator[dict]:
    """Merge and remove each text's ``spans``, which pack the start in the high 32 bits and the end in the low 32."""
    for batch in slice_batches(batches, "content"):
        contents = batch["content"].to_pylist()
        removed = []
        kept = []
        for content, spans in zip(contents, batch["spans"]):
            starts, ends = np.divmod(np.sort(spans.values.to_numpy()), 1 << 32)
            max_ends = np.maximum.accumulate(ends)
            is_new_span = starts > np.concatenate([[-1], max_ends])[:-1]
            starts, ends = (
                starts[is_new_span].tolist(),
                max_ends[np.roll(is_new_span, -1)].tolist(),
            )
            removed.append(list(zip(starts, ends)))
            kept.append(
                b"".join(
                    content[begin:end]
                    for begin, end in zip([0, *ends], [*starts, len(content)])
                )
            )
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": list(map(len, contents)),
            "removed": removed,
            "kept": kept,
        }


def remove_repeats(
    docs: DataFrame, min_length: int = 50, skew_threshold: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    For every row, returns ``doc_id``, ``n_bytes``, the ``removed`` spans (start and exclusive end) and the ``kept``
    bytes, which may end mid-character. Texts are never truncated, and null text is treated as empty. Rows with the same
    id, including duplicate rows, are not deduplicated against each other. A row with a null id is left intact and does
    not affect other rows. Other columns are ignored. Empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    with Workspace() as workspace:
        duplicates = _find_duplicate_documents(texts, min_length, workspace)
        originals = texts.join(broadcast_if_small(duplicates), "doc_key", "left_anti")
        occurrences = _find_candidate_segments(
            texts, originals, min_length, skew_threshold, workspace
        )
        # A segment is removed in full from all but its first document, so a shorter repeat only matters if it occurs in
        # an even earlier document.
        members = _repeat_members(occurrences, min_length).filter(
            "length = segment_length AND copies > 1 OR first_doc_id < segment_first_id"
        )
        members = workspace.table(
            members.drop(
                "segment_first_id", "segment_length", "repeat_id", "n_occurrences"
            )
        )
        to_remove = _resolve_positions(occurrences, members).filter(
            "doc_key.doc_id > first_doc_id"
        )
        spans = to_remove.selectExpr(
            "doc_key", "shiftleft(bigint(start), 32) + start + length AS span"
        ).union(duplicates)
        spans = stored(
            group_and_aggregate(spans, ["doc_key"], "collect_set(span) AS spans")
        )
    texts_with_spans = texts.join(spans, "doc_key", "left").selectExpr(
        "doc_key.doc_id",
        "binary(coalesce(text, '')) AS content",
        "coalesce(spans, array()) AS spans",
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(texts_with_spans, _remove_spans, schema)
