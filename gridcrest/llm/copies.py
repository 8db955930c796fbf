"""Exact deduplication with separate handling of heavy hitters, using only built-in Spark functions.

A Misra-Gries summary (Misra and Gries, 1982) with k counters finds every digest that occurs in more than 1/k of the
rows. An exact count of these candidates removes false positives and selects the id to keep for each group. The heavy
hitters, at most k, are broadcast, so their rows are resolved without a shuffle. Only the remaining digests are
shuffled, and none of them accounts for more than 1/k of the rows.
"""

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate, first_per_key
from gridcrest.llm.corpus import Workspace, lower_ascii, stored
from gridcrest.session import get_parallelism

# Number of counters in the Misra-Gries summary. This is the maximum that Spark allows.
HEAVY_HITTER_COUNTERS = 10_000

_DIGEST_EXPR = (
    f"""unhex(sha2({lower_ascii("coalesce(string(text), '')")}, 256)) AS digest"""
)
_GROUP_AGGREGATES = ("max(doc_id) AS keep_id", "count(*) AS group_size")


def _compute_digests(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", _DIGEST_EXPR, *extra_exprs)


def find_heavy_hitters(
    digests: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for duplicate groups with over ``1 / counters`` of the rows."""
    if not 1 <= counters <= HEAVY_HITTER_COUNTERS:
        raise ValueError(
            f"The summary takes from 1 to {HEAVY_HITTER_COUNTERS} counters."
        )
    # The per-task summaries are merged at the end, so the task count must scale with the cluster, not the input.
    hex_digests = digests.selectExpr("hex(digest) AS name").coalesce(
        get_parallelism(digests.sparkSession)
    )
    candidates = hex_digests.freqItems(["name"], 1 / counters).selectExpr(
        "explode(name_freqItems) AS name"
    )
    candidate_rows = digests.join(
        candidates.selectExpr("unhex(name) AS digest").hint("broadcast"),
        "digest",
        "left_semi",
    )
    return stored(
        group_and_aggregate(candidate_rows, ["digest"], *_GROUP_AGGREGATES).filter(
            f"group_size > {max(digests.count() // counters, 1)}"
        )
    )


def _join_duplicate_groups(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    hot_groups = heavy_hitters.hint("broadcast")
    cold_rows = digests.join(hot_groups, "digest", "left_anti")
    cold_groups = group_and_aggregate(cold_rows, ["digest"], *_GROUP_AGGREGATES).hint(
        "merge"
    )
    return digests.join(hot_groups, "digest").unionByName(
        cold_rows.join(cold_groups, "digest")
    )


def find_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row; the largest id is kept.

    Texts are duplicates if they are identical after ASCII lowercasing. Each is read once, in full, and never shuffled.
    Null text is treated as empty. Repeated rows are each counted and returned, with the same flags. Null ids rank last,
    so ``keep_id`` is null only if all ids in the group are null. Other columns are ignored. Empty input returns no
    rows. ``counters`` affects performance only.
    """
    with Workspace() as workspace:
        digests = workspace.table(_compute_digests(docs))
        with_groups = _join_duplicate_groups(
            digests, find_heavy_hitters(digests, counters)
        )
        return stored(
            with_groups.selectExpr(
                "doc_id",
                "keep_id",
                "group_size",
                "doc_id <=> keep_id AS kept",
                "lower(hex(digest)) AS text_sha256",
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`find_exact_duplicates` group. Ties on id are broken by row hash.

    Duplicates in heavy-hitter groups are filtered out as they are read, so their texts are never shuffled.
    """
    with Workspace() as workspace:
        heavy_hitters = find_heavy_hitters(
            workspace.table(_compute_digests(docs)), counters
        )
    joined = _compute_digests(docs, "struct(*) AS row").join(
        heavy_hitters.hint("broadcast"), "digest", "left"
    )
    candidates = joined.filter("group_size IS NULL OR doc_id <=> keep_id")
    return first_per_key(
        candidates, ["digest"], "doc_id DESC, xxhash64(to_json(row))"
    ).select("row.*")
