"""Group rare spellings under a much more frequent word at edit distance 1, using a trie of letter-group counts.

The trie is partitioned across the cluster. A word's length and first few counts form its branch key, and large branches
are split into blocks. Spark traverses those upper levels by shuffling each word to the few branches reachable within
one edit. Each task then builds one block's trie at a time and streams probe words against it. A block that exceeds one
task's share of the work is replicated, and its probes are distributed across the replicas.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate, first_per_key, union_by_name
from gridcrest.functions.literals import literal, literals
from gridcrest.llm.arrays import Batches, map_batches, run_heads, runs, slice_batches
from gridcrest.llm.corpus import (
    Workspace,
    broadcast_or_salted_join,
    lower_ascii,
    stored,
)
from gridcrest.llm.letter_trie import LetterTrie, to_code_points
from gridcrest.session import get_parallelism

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Letters of Western European languages, most frequent first. Accented and rare letters share a group with others.
LETTER_GROUPS = (
    "eèéêë",
    "nñ",
    "t",
    "aàáâãäå",
    "iìíîï",
    "r",
    "sß",
    "oòóôõöø",
    "l",
    "d",
    "uùúûü",
    "h",
    "cçk",
    "mw",
    "pb",
    "gfy",
)

_TASK_CODE_POINTS = 1 << 22
_TRIE_KEY_COLUMNS = ("branch_no", "block", "replica")
_PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"

# A block receives about this many probes per indexed word, so additional replicas would cost more than they save.
_MAX_REPLICAS = 16

# Sort order within a block: indexed words, then same-length probes (substitution), then longer probes (deletion).
_RESIDENT, _REPLACING, _DELETING = range(3)


@dataclass(frozen=True)
class TrieConfig:
    """Trie layout settings. These affect performance only, not results.

    The trie has one level for each of the ``groups`` and one for all other code points. Spark traverses the first
    ``spread_levels`` levels. ``block_code_points`` is the approximate maximum size of a block.
    """

    groups: tuple[str, ...] = LETTER_GROUPS
    spread_levels: int = 4
    block_code_points: int = 1 << 21

    def __post_init__(self):
        letters = "".join(self.groups)
        if (
            len(set(letters)) < len(letters)
            or not all(self.groups)
            or not 1 <= self.spread_levels <= len(self.groups)
        ):
            raise ValueError(
                "Groups must be disjoint and not empty, and from one to all of them are spread."
            )


def extract_words(
    docs: DataFrame, min_length: int = 7, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Texts are never truncated, and null text yields no words. Duplicate rows each yield their words, null ids are
    preserved, and other columns are ignored.
    """
    pattern = literal(f"{letter_pattern}{{{max(min_length, 1)},}}+")
    matches = docs.selectExpr(
        "doc_id", f"explode(regexp_extract_all(string(text), {pattern}, 0)) AS run"
    )
    return matches.selectExpr("doc_id", f"{lower_ascii('run')} AS word")


def _branch_offsets_expr(levels: int) -> str:
    """Return a SQL array of the branches a word is routed to, each as a role followed by length and count offsets.

    Index ``levels`` represents all deeper levels. A count is only incremented at a deeper level than the decremented
    one, because the opposite case is found when the other word probes for this one.
    """
    edits = [(_RESIDENT, 0, levels, levels), (_REPLACING, 0, levels, levels)]
    edits += [
        (_REPLACING, 0, dec_level, inc_level)
        for dec_level, inc_level in combinations(range(levels + 1), 2)
    ]
    edits += [(_DELETING, -1, dec_level, levels) for dec_level in range(levels + 1)]
    offsets = (
        [
            role,
            length_delta,
            *((level == inc_level) - (level == dec_level) for level in range(levels)),
        ]
        for role, length_delta, dec_level, inc_level in edits
    )
    return f"array({', '.join(f'array({literals(offset)})' for offset in offsets)})"


def _group_by_trie_and_role(
    batches: Batches,
) -> Iterator[tuple[list[int], int, pa.RecordBatch]]:
    """Yield runs of consecutive rows with the same trie key and role."""
    for batch in slice_batches(batches, "word"):
        keys = [batch[name].to_numpy() for name in (*_TRIE_KEY_COLUMNS, "role")]
        for start, size in zip(*runs(np.cumsum(sum(map(run_heads, keys))))):
            *trie_key, role = (key[start] for key in keys)
            yield trie_key, role, batch.slice(start, size)


def _search_partition(batches: Batches, groups: tuple[str, ...]) -> Iterator[dict]:
    for _, trie_runs in groupby(_group_by_trie_and_role(batches), lambda run: run[0]):
        index_batches, trie = [], None
        for _, role, rows in trie_runs:
            if role == _RESIDENT:
                index_batches.append(rows)
            elif index_batches:
                if trie is None:
                    indexed_rows = pa.concat_batches(index_batches)
                    trie = LetterTrie(to_code_points(indexed_rows["word"]), groups)
                if matches := list(trie.near(to_code_points(rows["word"]))):
                    probe_indices, word_indices, is_mutual = map(
                        np.concatenate, zip(*matches)
                    )
                    probe = rows.take(probe_indices)
                    other = indexed_rows.take(word_indices)
                    dedup_mask = pc.or_(
                        ~is_mutual, pc.greater(probe["word"], other["word"])
                    )
                    probe = probe.filter(dedup_mask)
                    other = other.filter(dedup_mask)
                    yield {
                        "word": probe["word"],
                        "n": probe["n"],
                        "other": other["word"],
                        "other_n": other["n"],
                    }


def _compute_one_edit_pairs(
    vocabulary: DataFrame, shape: TrieConfig, workspace: Workspace
) -> DataFrame:
    branch_keys = [f"count_{level}" for level in range(shape.spread_levels + 1)]
    counts = [
        f"length(word) - length(translate(word, {literal(letters)}, ''))"
        for letters in shape.groups
    ]
    words = vocabulary.selectExpr(
        "word", "n", *map("{} AS {}".format, ["length(word)", *counts], branch_keys)
    )
    n_words, n_code_points = vocabulary.selectExpr(
        "count(*)", "coalesce(sum(length(word)), 0)"
    ).first()
    n_tasks = max(
        2 * get_parallelism(words.sparkSession), n_code_points // _TASK_CODE_POINTS
    )
    branches = workspace.table(
        group_and_aggregate(words, branch_keys, "count(*) AS n_words").selectExpr(
            "*",
            "monotonically_increasing_id() AS branch_no",
            f"least(n_words, ceil(n_words * count_0 / {shape.block_code_points})) AS n_blocks",
            f"least({_MAX_REPLICAS}, ceil(n_words / n_blocks * {n_tasks / max(n_words, 1)}D)) AS n_replicas",
        )
    )

    def hash_or_replicate(name: str, count: str, is_hashed: str) -> str:
        return f"explode(IF({is_hashed}, array(pmod(xxhash64(word), {count})), sequence(0L, {count} - 1))) AS {name}"

    exploded = words.selectExpr(
        "*", f"explode({_branch_offsets_expr(shape.spread_levels)}) AS move"
    ).selectExpr(
        "word",
        "n",
        "move[0] AS role",
        *(f"{name} + move[{i}] AS {name}" for i, name in enumerate(branch_keys, 1)),
    )
    routed = (
        broadcast_or_salted_join(exploded, branches, branch_keys, "n_words", "inner")
        .selectExpr("*", hash_or_replicate("block", "n_blocks", f"role = {_RESIDENT}"))
        .selectExpr(
            "*", hash_or_replicate("replica", "n_replicas", f"role != {_RESIDENT}")
        )
        .select(*_TRIE_KEY_COLUMNS, "role", "word", "n")
    )
    ordered = routed.repartition(n_tasks, *_TRIE_KEY_COLUMNS).sortWithinPartitions(
        *_TRIE_KEY_COLUMNS, "role"
    )
    return map_batches(ordered, _search_partition, _PAIR_SCHEMA, shape.groups)


def find_one_edit_pairs(
    vocabulary: DataFrame, shape: TrieConfig = TrieConfig()
) -> DataFrame:
    """Find pairs of words that differ by one inserted, deleted or substituted code point.

    Each pair is returned once, as ``word`` and ``other``. ``vocabulary`` must be a materialized table of distinct,
    non-empty words, each with its count ``n``.
    """
    with Workspace() as workspace:
        return stored(_compute_one_edit_pairs(vocabulary, shape, workspace))


def _propagate_roots(forms: DataFrame, workspace: Workspace) -> DataFrame:
    """Propagate each root from forms to their variants, one level per iteration.

    Counts shrink by at least the ratio at each level, so few iterations are needed. The join key is the form, which
    limits skew: a form has no more variants than it has possible edits, however large its whole group is.
    """
    with_form = forms.selectExpr("word AS form").hint("merge")
    levels = [
        workspace.table(
            forms.join(with_form, "form", "left_anti").selectExpr("*", "form AS root")
        )
    ]
    while not levels[-1].isEmpty():
        parents = levels[-1].selectExpr("word AS form", "root").hint("merge")
        levels.append(workspace.table(forms.join(parents, "form")))
    return union_by_name(*levels)


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    shape: TrieConfig = TrieConfig(),
) -> DataFrame:
    """Group the spelling variants in the ``word`` column of ``occurrences``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word that has at least
    ``min_length`` code points and occurs at least ``min_count`` times. A word's form is the most frequent of its
    ``n_near`` neighbors at edit distance 1, with ties broken by code-point order, provided that neighbor occurs at
    least ``ratio`` times as often. Otherwise ``form`` and ``form_n`` are null. The root is the last word in the chain
    of forms.

    Every row is counted, including duplicates. Null and empty words are dropped, long words are never truncated, and
    other columns are ignored. Empty input returns no rows.
    """
    if ratio < 2:
        raise ValueError("A form must be at least twice as common as its variant.")
    long_enough = occurrences.selectExpr("string(word) AS word").filter(
        f"length(word) >= {max(min_length, 1)}"
    )
    with Workspace() as workspace:
        vocabulary = workspace.table(
            group_and_aggregate(long_enough, ["word"], "count(*) AS n").filter(
                f"n >= {min_count}"
            )
        )
        neighbors = workspace.table(
            _compute_one_edit_pairs(vocabulary, shape, workspace)
        ).selectExpr(
            "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, form, form_n)"
        )
        forms = first_per_key(
            neighbors.filter(f"form_n >= {ratio} * n").drop("n"),
            ["word"],
            "form_n DESC, form",
        )
        grouped = vocabulary.join(
            group_and_aggregate(neighbors, ["word"], "count(*) AS n_near").hint(
                "merge"
            ),
            "word",
            "left",
        ).join(
            _propagate_roots(workspace.table(forms), workspace).hint("merge"),
            "word",
            "left",
        )
        return stored(
            grouped.selectExpr(
                "word",
                "form",
                "coalesce(root, word) AS root",
                "n",
                "coalesce(n_near, 0) AS n_near",
                "form_n",
            )
        )
