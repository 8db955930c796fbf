"""Test exact deduplication against a dict-based reference, including the separate path for heavy hitters."""

import hashlib

import pytest

from gridcrest.llm import copies, queries
from tests.llm.texts import (
    make_corpus_df,
    get_physical_plan,
    generate_text,
    run_sql,
    with_edge_cases,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    settings,
    sort_tuples,
    collect_tuples,
)

LONG_TEXT = generate_text(0, 200_000)
ROWS = (
    with_edge_cases(
        [
            *["Cookie Notice", "COOKIE notice"] * 150,
            *(generate_text(seed % 70, 9) for seed in range(100)),
            *("Été", "été", "ÉTé", "K", "K", "k", "a b", "a  b", "a b "),
            *(LONG_TEXT, LONG_TEXT.upper(), LONG_TEXT + "."),
        ]
    )
    + [(None, "only without an id")] * 2
)


def normalise_text(text):
    return (text or "").encode().lower()


def expected_groups():
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault(normalise_text(text), []).append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


def test_matches_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        collect_dicts(queries.exact_copies(spark, sample_dir)),
        run_sql(sample_dir, "exact_copies"),
    )


@pytest.mark.parametrize("counters", [1, 4, copies.HEAVY_HITTER_COUNTERS])
def test_deduplication_is_independent_of_heavy_hitter_selection(spark, counters):
    docs_df = make_corpus_df(spark, ROWS)
    groups = expected_groups()
    expected = []
    for doc_id, text in ROWS:
        keep_id, group_size = groups[normalise_text(text)]
        expected.append(
            (
                doc_id,
                keep_id,
                group_size,
                doc_id == keep_id,
                hashlib.sha256(normalise_text(text)).hexdigest(),
            )
        )
    assert collect_tuples(
        copies.find_exact_duplicates(docs_df, counters)
    ) == sort_tuples(expected)

    deduplicated_df = copies.drop_exact_duplicates(docs_df, counters)
    actual = [
        (normalise_text(text), doc_id)
        for doc_id, text in collect_tuples(deduplicated_df, "doc_id", "text")
    ]
    assert sorted(actual) == sorted(
        (text, keep_id) for text, (keep_id, _) in groups.items()
    )
    assert deduplicated_df.columns == docs_df.columns


def test_heavy_hitters_are_counted_exactly_and_bypass_shuffle(spark):
    text_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'warm' ELSE string(id DIV 4) END AS text"
    digests_df = copies._compute_digests(
        spark.range(60_000, numPartitions=40).selectExpr("id AS doc_id", text_expr)
    )
    heavy_hitters_df = copies.find_heavy_hitters(digests_df, counters=100)
    assert collect_tuples(heavy_hitters_df, "group_size", "keep_id") == [
        (800, 59_951),
        (20_000, 59_997),
    ]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = copies._join_duplicate_groups(digests_df, heavy_hitters_df)
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
        ]
    assert (
        sum(partition_sizes) == 60_000
        and max(partition_sizes) < 7_000
        and "Python" not in get_physical_plan(joined_df)
        and "Arrow" not in get_physical_plan(joined_df)
    )


def test_handles_empty_input_and_rejects_zero_counters(spark):
    empty_df = make_corpus_df(spark, [])
    assert (
        copies.find_exact_duplicates(empty_df).collect()
        == copies.drop_exact_duplicates(empty_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="counters"):
        copies.find_exact_duplicates(empty_df, counters=0)
