"""Test repeated-passage detection and removal against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridcrest.llm import corpus, passages, queries, repeats, suffix_array
from tests.llm.texts import (
    make_corpus_df,
    apply_random_edits,
    get_physical_plan,
    generate_text,
    with_edge_cases,
)
from tests.support import (
    group_by_key,
    collect_dicts,
    settings,
    sort_tuples,
    get_partition_sizes,
    collect_tuples,
)


def reference_remove_repeats(rows, length):
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        first_doc_ids.update(
            (data[pos : pos + length], doc_id) for pos in range(len(data) - length + 1)
        )
    for doc_id, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[pos : pos + length]] < doc_id:
                removed_mask[pos : pos + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def run_repeat_removal(spark, rows, *args):
    result = collect_dicts(repeats.remove_repeats(make_corpus_df(spark, rows), *args))
    return collect_tuples(
        row | {"removed": [list(span.values()) for span in row["removed"]]}
        for row in result
    )


def make_rows_with_repeats():
    rng = random.Random(2)
    base = generate_text("base", 60)
    line = generate_text("line", 12)
    texts = [apply_random_edits(base, seed, seed % 3) for seed in range(30)]
    texts += [
        f"{generate_text(seed, 9)} {line[: 44 + seed]}{seed}é{generate_text(-seed, 5)}"
        for seed in range(30)
    ]
    texts += [
        "".join(rng.choices("a\x00", [30, 1], k=rng.randint(45, 150)))
        for _ in range(15)
    ]
    texts += [
        "ab" * 90,
        "ba" * 26,
        "é" * 30 + "è",
        "é" * 30 + "ê",
        line[:49],
        line[:50],
    ]
    rng.shuffle(texts)
    return with_edge_cases(texts)


@pytest.mark.parametrize("length, crowd", [(50, 4096), (50, 3), (9, 20)])
def test_removal_handles_duplicates_periodic_text_and_edge_cases(
    spark, length, crowd, monkeypatch
):
    monkeypatch.setattr(corpus, "HOT_ROWS", 15)
    assert run_repeat_removal(
        spark, make_rows_with_repeats(), length, crowd
    ) == sort_tuples(reference_remove_repeats(make_rows_with_repeats(), length))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_skewed_anchors_are_split_with_or_without_broadcast(
    spark, broadcast_limit, monkeypatch
):
    max_variant_counts = []
    original_scan = repeats._repeat_members

    def scan_spy(occurrences, *args):
        variant_counts_df = (
            occurrences.select("anchor", "segment").distinct().groupBy("anchor").count()
        )
        max_variant_counts.append(max(collect_tuples(variant_counts_df, "count")))
        return original_scan(occurrences, *args)

    monkeypatch.setattr(repeats, "_repeat_members", scan_spy)
    rows = [
        (
            seed,
            f"{generate_text(seed, 6)} {generate_text('line', 12)[:45]} {generate_text(-seed - 1, 6)}",
        )
        for seed in range(300)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert run_repeat_removal(spark, rows, 50, 5) == sort_tuples(
            reference_remove_repeats(rows, 50)
        )
    assert max_variant_counts[0] <= (5,)


def test_anchors_are_partitioned_evenly_in_one_shuffle(spark):
    docs_df = make_corpus_df(
        spark, [(seed, generate_text(seed % 100, 1000)) for seed in range(200)]
    )
    anchors_df = repeats._find_repeated_anchors(
        repeats._split_into_parts(corpus.select_keyed_texts(docs_df), 50), 50, 160, 4096
    )
    sizes = get_partition_sizes(anchors_df)
    assert (
        get_physical_plan(anchors_df).count("Exchange") == 1
        and len(sizes) == 20
        and max(sizes) < 1.15 * min(sizes)
    )


@given(
    st.lists(
        st.text("ab", min_size=20, max_size=60).map(str.encode), min_size=1, max_size=6
    ),
    st.integers(8, 20),
)
def test_segmentation_is_independent_of_other_parts_in_batch(contents, length):
    batched = repeats.split_into_segments(contents, length)
    for index, content in enumerate(contents):
        single = repeats.split_into_segments([content], length)
        assert single.windows.sum() == len(content) - length + 1
        assert all(
            np.array_equal(single_field, batched_field[batched.part == index])
            for single_field, batched_field in zip(single[1:], batched[1:])
        )


def test_removes_passages_spanning_part_boundaries(spark):
    long_text = random.Random(1).randbytes(1_100_000).hex()
    boundary = 1 << 20
    rows = [
        (1, long_text[boundary - 1 : boundary + 49]),
        (2, long_text),
        (3, long_text[2 * boundary - 30 : 2 * boundary + 70]),
    ]
    assert [row[2] for row in run_repeat_removal(spark, rows)] == [
        [],
        [[boundary - 1, boundary + 49]],
        [[0, 100]],
    ]


def test_repeat_removals_match_reference_on_sample_data(spark, sample_dir, table):
    expected = reference_remove_repeats(
        [(row["doc_id"], row["text"]) for row in table("documents")], 50
    )
    assert collect_tuples(queries.repeat_removals(spark, sample_dir)) == sort_tuples(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in expected
    )


def test_groups_contain_equal_strings_and_cover_every_repeated_window(spark):
    texts = dict(
        enumerate(text.encode() for _, text in make_rows_with_repeats() if text)
    )
    docs_df = make_corpus_df(
        spark, [(doc_id, data.decode()) for doc_id, data in texts.items()]
    )
    max_group_sizes = Counter()
    for group in group_by_key(
        collect_dicts(repeats.find_maximal_repeats(docs_df)), "repeat_id"
    ).values():
        [string] = {
            texts[row["doc_id"]][row["start"] :][: row["length"]] for row in group
        }
        first_doc_id = min(row["doc_id"] for row in group)
        assert set(collect_tuples(group, "n_occurrences", "first_doc_id")) == {
            (len(group), first_doc_id)
        }
        max_group_sizes |= Counter(
            {string[pos : pos + 50]: len(group) for pos in range(len(string) - 49)}
        )
    window_counts = Counter(
        data[pos : pos + 50] for data in texts.values() for pos in range(len(data) - 49)
    )
    assert max_group_sizes == {
        window: count for window, count in window_counts.items() if count > 1
    }


def reference_find_repeats(rows, length):
    occurrences_by_window = {}
    for doc_id, text in rows:
        data = (text or "").encode() if doc_id is not None else b""
        for pos in range(len(data) - length + 1):
            occurrences_by_window.setdefault(data[pos : pos + length], []).append(
                (doc_id, pos, data)
            )
    for occurrences in occurrences_by_window.values():
        strings = {
            commonprefix([data[pos:], other[other_pos:]])
            for (_, pos, data), (_, other_pos, other) in combinations(occurrences, 2)
            if 0 in (pos, other_pos) or data[pos - 1] != other[other_pos - 1]
        }
        for string in strings:
            yield len(string), sorted(
                (doc_id, pos)
                for doc_id, pos, data in occurrences
                if data.startswith(string, pos)
            )


def group_repeats(occurrences_df):
    groups = group_by_key(collect_dicts(occurrences_df), "repeat_id").values()
    return sorted(
        (group[0]["length"], sorted((row["doc_id"], row["start"]) for row in group))
        for group in groups
    )


def test_repeated_passages_match_reference_on_sample_data(spark, sample_dir, table):
    expected = sorted(
        reference_find_repeats(
            [(row["doc_id"], row["text"]) for row in table("documents")], 250
        )
    )
    assert (
        group_repeats(
            repeats.explode_occurrences(queries.repeated_passages(spark, sample_dir))
        )
        == expected
        != []
    )


@pytest.mark.parametrize("crowd", [4096, 1])
def test_each_passage_is_reported_once_at_full_length(spark, crowd):
    passage = generate_text("passage", 50)
    texts = [
        f"A{passage}B",
        f"C{passage}D",
        f"E{passage[60:220]}F{passage[150:]}",
        apply_random_edits(passage, 1, 1),
        "ab" * 60,
    ]
    rows = with_edge_cases(texts)
    actual = group_repeats(
        repeats.find_maximal_repeats(make_corpus_df(spark, rows), 50, crowd)
    )
    assert (len(passage), [(0, 1), (0, 1), (1, 1), (1, 1)]) in actual
    assert actual == sorted(reference_find_repeats(rows, 50))


def test_finds_maximal_repeats_in_nested_adjacent_and_recurring_runs(spark):
    rng = random.Random(5)
    units = ["a", "ab", "aab", "abc", "é", "abababababc", "0123456789xy"]
    texts = [
        "".join(rng.choice(units) * rng.randint(1, 9) for _ in range(rng.randint(1, 5)))
        for _ in range(40)
    ]
    rows = with_edge_cases(texts)
    actual = collect_dicts(repeats.find_maximal_repeats(make_corpus_df(spark, rows), 8))
    assert sorted(reference_find_repeats(rows, 8)) == sorted(
        (group[0]["length"], collect_tuples(group, "doc_id", "start"))
        for group in group_by_key(actual, "repeat_id").values()
    )
    assert dict(collect_tuples(actual, "repeat_id", "n_occurrences")) == Counter(
        row["repeat_id"] for row in actual
    )


def test_row_count_is_linear_in_periodic_text_length(spark):
    periods = 5_000
    actual = collect_dicts(
        repeats.find_repeat_series(
            make_corpus_df(spark, [(1, "loop " * periods + "AGAIN" * periods)]), 50
        )
    )
    assert len(actual) < 4 * periods
    assert sum(row["n_places"] for row in actual) == 2 * sum(
        periods - copies + 1 for copies in range(10, periods)
    )


def test_extend_series_yields_one_candidate_past_run_end_per_start():
    content = b"ab" * 500 + b"xyz" * 500
    series = next(passages.build_initial_series(content, list(range(0, 993, 2)), 8))
    assert series == passages.OccurrenceSeries(
        start=0, step=2, n_places=496, length=7, reach=1000, stride=1
    )
    extended = [
        candidate
        for candidate, _ in passages.extend_series(
            content, list(range(8, len(content))), series._replace(stride=4096)
        )
    ]
    assert sorted(
        candidate.start
        for candidate in extended
        if candidate.start + candidate.length > 1000
    ) == list(range(0, 992, 2))


def test_empty_corpus_has_no_repeats(spark):
    assert collect_dicts(repeats.find_maximal_repeats(make_corpus_df(spark, []))) == []


@given(
    st.lists(
        st.text("ab\x00", min_size=1, max_size=12).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_interval_scan_finds_exactly_the_maximal_repeats(strings):
    occurrences_by_substring = {}
    for index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 2, len(string) + 1):
                neighbours = string[start - 1] if start else (index,), (
                    string[end] if end < len(string) else (index,)
                )
                occurrences_by_substring.setdefault(string[start:end], {})[
                    index, start
                ] = neighbours
    expected = [
        (len(repeat), sorted(occurrences))
        for repeat, occurrences in occurrences_by_substring.items()
        if all(len(set(side)) > 1 for side in zip(*occurrences.values()))
    ]
    suffixes = suffix_array.build_suffix_array(
        strings, np.array([len(string) for string in strings])
    )
    assert sorted(expected) == sorted(
        (length, sorted(zip(suffixes.string[first:end], suffixes.offset[first:end])))
        for first, end, length in suffix_array.find_maximal_intervals(suffixes, 2)
    )
