"""Detect benchmark contamination with a size-partitioned MinHash containment search, using only built-in functions.

A short item and a long document have near-zero Jaccard similarity, so their signatures cannot be compared element-wise.
Instead, each item's bottom-k MinHash sketch is matched against the document's small hashes. Items are partitioned by
size into powers of two, and each partition's upper bound determines its k, which exceeds the number of shingles that a
contained item may be missing. The sketch therefore has no false negatives. Candidates are verified on exact shingles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate, salted_join
from gridcrest.functions.literals import literal
from gridcrest.llm.corpus import (
    MAX_BROADCAST_ROWS,
    DOC_KEY,
    Workspace,
    broadcast_if_small,
    select_keyed_texts,
    stored,
)

# Number of sketch hashes that an item at its size partition's upper bound must share with a document.
_SKETCH_HITS = 3

# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and CJK ideographs.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{N}}]"


def _tokenize(texts: DataFrame, key: str) -> DataFrame:
    return texts.selectExpr(
        key, f"regexp_extract_all(lower(text), {literal(_WORD_PATTERN)}, 0) AS words"
    )


def _build_shingles(
    tokenized: DataFrame, key: str, widths: Sequence[str], max_width: int
) -> DataFrame:
    """Return one row per word n-gram of each ``width``, with the ``shingle``, its ``hash`` and the n-gram count."""
    positions = tokenized.selectExpr(
        "*", "explode(IF(size(words) > 0, sequence(0, size(words) - 1), NULL)) AS at"
    )
    width_expr = (
        widths[0] if len(widths) == 1 else f"explode(array({', '.join(widths)}))"
    )
    word_exprs = ", ".join(
        f"IF({offset} < width, get(words, at + {offset}), NULL)"
        for offset in range(max_width)
    )
    return (
        positions.selectExpr("*", f"{width_expr} AS width")
        .filter("at + width <= size(words)")
        .selectExpr(
            key,
            "width",
            f"concat_ws(' ', {word_exprs}) AS shingle",
            f"xxhash64({word_exprs}) AS hash",
            "size(words) - width + 1 AS n_windows",
        )
    )


def _build_sketches(item_shingles: DataFrame, percent: int) -> DataFrame:
    """Compute each item's size partition, its sketch, and the number of sketch hashes a containing document must match."""
    hash_sets = group_and_aggregate(
        item_shingles,
        ["item_key"],
        "count(*) AS n_shingles",
        "sort_array(collect_set(hash)) AS hashes",
    )
    with_bounds = hash_sets.selectExpr(
        "*",
        f"n_shingles * {100 - percent} DIV 100 AS may_lack",
        "shiftleft(1L, int(ceil(log2(n_shingles)))) AS size_bound",
    )
    sketch_expr = (
        f"slice(hashes, 1, int(size_bound * {100 - percent} DIV 100) + {_SKETCH_HITS})"
    )
    return with_bounds.selectExpr(
        "*",
        f"{sketch_expr} AS sketch",
        f"size({sketch_expr}) - may_lack AS hits_needed",
    ).drop("hashes")


def _max_sketch_hash(sketches: DataFrame) -> str:
    """Return SQL for the maximum sketch hash over the size partitions (at most 32) whose items could fit in a document."""
    partitions = group_and_aggregate(
        sketches,
        ["size_bound"],
        "min(n_shingles - may_lack) AS shortest",
        "max(array_max(sketch)) AS ceiling",
    )
    max_hash_exprs = [
        f"IF(n_windows >= {row.shortest}, {row.ceiling}L, NULL)"
        for row in partitions.collect()
    ]
    return f"greatest({', '.join([*max_hash_exprs, 'bigint(NULL)', 'bigint(NULL)'])})"


def _look_up(
    shingles: DataFrame, index: DataFrame, key: str, broadcast_rows: int
) -> DataFrame:
    """Join shingles to an index: broadcast it if small, otherwise salt the join to handle skew from common passages."""
    if index.count() <= broadcast_rows:
        return shingles.join(index.hint("broadcast"), key)
    return salted_join(shingles, index.hint("merge"), [key])


def _find_containment_matches(
    docs: DataFrame, items: DataFrame, width: int, percent: int, broadcast_rows: int
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the percentage must be from 1 to 100."
        )
    texts = select_keyed_texts(docs)
    item_texts = items.selectExpr(
        "struct(item_id, xxhash64(text) AS text_hash) AS item_key",
        "string(text) AS text",
    )
    pair_keys = ["doc_key", "item_key"]
    with Workspace() as workspace:
        item_windows = _build_shingles(
            _tokenize(item_texts, "item_key"),
            "item_key",
            [f"least(size(words), {width})"],
            width,
        )
        item_shingles = workspace.table(item_windows.drop("n_windows").distinct())
        widths = [
            str(row.width) for row in item_shingles.select("width").distinct().collect()
        ] or [str(width)]
        sketches = workspace.table(_build_sketches(item_shingles, percent))
        postings = sketches.selectExpr(
            "explode(sketch) AS hash", "item_key", "n_shingles", "hits_needed"
        )

        doc_shingles = _build_shingles(
            _tokenize(texts, "doc_key"), "doc_key", widths, width
        )
        hits = _look_up(
            doc_shingles.filter(f"hash <= {_max_sketch_hash(sketches)}"),
            postings,
            "hash",
            broadcast_rows,
        )
        hit_counts = group_and_aggregate(
            hits,
            [*pair_keys, "n_shingles", "hits_needed"],
            "count(DISTINCT hash) AS hits",
        )
        candidates = workspace.table(
            hit_counts.filter("hits >= hits_needed").select(*pair_keys, "n_shingles")
        )

        candidate_keys = broadcast_if_small(
            candidates.select("doc_key"), broadcast_rows
        )
        candidate_docs = _tokenize(
            texts.join(candidate_keys, "doc_key", "left_semi"), "doc_key"
        )
        candidate_shingles = _build_shingles(candidate_docs, "doc_key", widths, width)
        shared_shingles = _look_up(
            candidate_shingles,
            item_shingles.select("item_key", "shingle"),
            "shingle",
            broadcast_rows,
        )
        overlaps = group_and_aggregate(
            shared_shingles, pair_keys, "count(DISTINCT shingle) AS n_shared"
        ).join(candidates, pair_keys)
        return stored(overlaps.filter(f"100 * n_shared >= {percent} * n_shingles"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least ``percent`` of the item's distinct shingles.

    Returns ``doc_id``, ``item_id``, the item's ``n_shingles``, ``n_shared`` and ``containment``. Words are
    case-insensitive runs of letters and digits; in scripts without spaces, each letter is a word. An item with fewer
    than ``shingle_words`` words forms a single, shorter shingle. Texts are read in full; null texts and texts without
    words match nothing. Duplicate rows are reported once, different texts with the same id are reported separately, and
    null ids are preserved. Other columns are ignored. An index or candidate list of up to ``broadcast_rows`` rows is
    broadcast, and a larger one is shuffled. Empty input returns no rows.
    """
    return _find_containment_matches(
        docs, items, shingle_words, percent, broadcast_rows
    ).selectExpr(
        "doc_key.doc_id",
        "item_key.item_id",
        "n_shingles",
        "n_shared",
        "n_shared / n_shingles AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, preserving all columns and duplicates of the other rows."""
    matches = _find_containment_matches(
        docs, items, shingle_words, percent, broadcast_rows
    )
    keyed_docs = docs.selectExpr(f"{DOC_KEY} AS doc_key", "struct(*) AS row")
    return keyed_docs.join(
        broadcast_if_small(matches.select("doc_key"), broadcast_rows),
        "doc_key",
        "left_anti",
    ).select("row.*")
