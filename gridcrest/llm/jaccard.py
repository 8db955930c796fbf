"""An exact Jaccard self-join on word shingles, by adaptive multi-match prefix filtering (Wang, Li and Feng, 2012).

1. Shingle frequencies are counted across the corpus in a fixed-size table, which orders shingles from rare to common.
2. Each document takes a prefix of its shingles in that order, extended to minimize its estimated cost. Each extra
   shingle raises the number of prefix matches required of a candidate by one.
3. Identical sets are deduplicated into one node. Dense groups (many nodes sharing a prefix shingle) are partitioned
   into blocks of bounded size, and every other node is a singleton block.
4. Two blocks that share enough prefix shingles form a tile. A task filters and verifies a tile with matrix products,
   and returns one row per node rather than per pair. Connected components merge the results across tiles.
5. When only components are needed, large dense groups are pre-clustered along a tree of their blocks. Tiles within a
   resulting component are skipped, so the cost of a well-connected dense group is linear in its size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
)

from gridcrest.frames import group_and_aggregate, first_per_key, union_by_name
from gridcrest.llm.arrays import (
    Batches,
    distinct,
    search_sorted,
    map_batches,
    slice_batches,
)
from gridcrest.llm.components import connected_components
from gridcrest.llm.corpus import (
    MAX_BROADCAST_ROWS,
    DOC_KEY,
    Workspace,
    broadcast_or_salted_join,
    hot_key_join,
    select_keyed_texts,
    stored,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTER_SHARDS = 1024
_COLUMNS_PER_PRODUCT = 4096
_NODES_PER_BLOCK = 512
# Nodes are grouped into blocks when more than this many share a prefix shingle.
_DENSE_GROUP_THRESHOLD = 8
# Replicate a block once per this many tiles to limit skew, so no single task has to join it to all of its tiles.
_TILES_PER_REPLICA = 64

_SIZE_CLASS = "int(log(1.25, size))"
_UNIQUE_PAIR_CONDITION = (
    "a.block < b.block OR a.block = b.block AND a.n_nodes + b.n_nodes > 2"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    The other fields only affect performance. ``max_matches`` limits prefix extension, ``counter_bits`` sizes the
    counter table (26 is recommended for terabytes), and ``block_shingles`` is the number of shingles per block. Dense
    groups with more than ``crowd_blocks`` blocks are pre-clustered, which takes one extra pass over the texts.
    """

    shingle_words: int = 5
    percent: int = 80
    max_matches: int = 8
    counter_bits: int = 22
    block_shingles: int = 1 << 17
    crowd_blocks: int = 8

    def __post_init__(self):
        if (
            min(self.shingle_words, self.max_matches) < 1
            or not 0 < self.percent <= 100
            or self.counter_bits < 10
        ):
            raise ValueError(f"Out of range: {self}")

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles. A shorter text forms a single shingle."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        n_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = word_hashes[:n_shingles]
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
            )
        return distinct(hashes.view(np.int64))

    def counter_of(self, shingles: np.ndarray) -> np.ndarray:
        return (shingles.view(np.uint64) >> (64 - self.counter_bits)).view(np.int64)

    def prefix_length(self, frequencies: np.ndarray) -> int:
        """Return the lowest-cost prefix length for a set, given its shingle frequencies in ascending order.

        The cost is the number of postings scanned, plus one pass over the set per candidate. Requiring m matches adds
        m - 1 shingles to the shortest safe prefix, but produces at most one candidate per m postings.
        """
        size = len(frequencies)
        max_missing = size * (100 - self.percent) // 100
        postings = np.cumsum(frequencies[: max_missing + self.max_matches] - 1.0)[
            max_missing:
        ]
        costs = postings + size * postings / np.arange(1, len(postings) + 1)
        return max_missing + 1 + int(costs.argmin()) if size else 0


def _count_partition(batches: Batches, similarity: SimilarityConfig) -> Iterator[dict]:
    counters = np.zeros(1 << similarity.counter_bits, np.uint32)
    for batch in slice_batches(batches, "text"):
        shingles = np.concatenate(
            [similarity.shingles(text) for text in batch["text"].to_pylist()]
        )
        np.add.at(counters, similarity.counter_of(shingles), np.uint32(1))
    shards = counters.reshape(_COUNTER_SHARDS, -1)
    nonempty_shards = np.flatnonzero(shards.any(axis=1))
    yield {
        "shard": nonempty_shards,
        "counts": [shards[shard].tobytes() for shard in nonempty_shards],
    }


def _sum_shards(batches: Batches) -> Iterator[dict]:
    totals = {}
    for batch in slice_batches(batches, "counts"):
        for shard, counts in zip(
            batch["shard"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[shard] = totals.get(shard, 0) + np.frombuffer(
                counts, np.uint32
            ).astype(np.int64)
    saturated = [
        np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()
        for total in totals.values()
    ]
    yield {"shard": list(totals), "counts": saturated}


def _count_shingles(texts: DataFrame, similarity: SimilarityConfig) -> Broadcast:
    """Broadcast an upper bound on each shingle's document frequency, in a table sized independently of the corpus."""
    schema = "shard bigint, counts binary"
    partial_counts = map_batches(
        texts.select("text"), _count_partition, schema, similarity
    )
    counters = np.zeros(1 << similarity.counter_bits, np.uint32)
    for shard, counts in map_batches(
        partial_counts.repartition("shard"), _sum_shards, schema
    ).collect():
        counters.reshape(_COUNTER_SHARDS, -1)[shard] = np.frombuffer(counts, np.uint32)
    return texts.sparkSession.sparkContext.broadcast(counters)


def _compute_signatures(
    batches: Batches, similarity: SimilarityConfig, counters: Broadcast
) -> Iterator[dict]:
    """Yield each document's shingle set size, set digest (null if empty) and prefix."""
    for batch in slice_batches(batches, "text"):
        shingle_sets = [similarity.shingles(text) for text in batch["text"].to_pylist()]
        prefixes = []
        for shingles in shingle_sets:
            frequencies = counters.value[similarity.counter_of(shingles)]
            order = np.argsort(frequencies, kind="stable")
            prefixes.append(
                shingles[order[: similarity.prefix_length(frequencies[order])]]
            )
        yield {
            "doc_key": batch["doc_key"],
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "prefix": prefixes,
        }


def _block_count_expr(similarity: SimilarityConfig) -> str:
    """Return a SQL aggregate for the fractional number of blocks that a group of nodes needs."""
    return f"sum(greatest(size / {similarity.block_shingles}, 1 / {_NODES_PER_BLOCK}))"


def _assign_blocks(
    keyed_nodes: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Hash-partition the nodes of each blocking key (``home``) into ``n_blocks``, identified by ``home`` and ``part``."""
    keyed_nodes = workspace.table(keyed_nodes)
    group_sizes = workspace.table(
        group_and_aggregate(
            keyed_nodes,
            ["home"],
            "count(*) AS n_nodes",
            f"ceil({_block_count_expr(similarity)}) AS n_blocks",
        )
    )
    members = hot_key_join(keyed_nodes, group_sizes, ["home"], "n_nodes").drop(
        "n_nodes"
    )
    partitioned = members.selectExpr("*", "pmod(xxhash64(node), n_blocks) AS part")
    return workspace.table(partitioned.selectExpr("*", "xxhash64(home, part) AS block"))


def _build_block_members(
    nodes: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return the nodes that share a prefix shingle with another node, with their ``shared`` shingles and ``block``."""
    postings = nodes.selectExpr("explode(prefix) AS shingle", "node")
    posting_counts = workspace.table(
        group_and_aggregate(postings, ["shingle"], "count(*) AS length").filter(
            "length > 1"
        )
    )
    candidates = group_and_aggregate(
        hot_key_join(postings, posting_counts, ["shingle"], "length"),
        ["node"],
        "collect_list(shingle) AS shared",
        "max(struct(length, shingle)) AS longest",
    )
    blocking_key = f"IF(longest.length > {_DENSE_GROUP_THRESHOLD}, xxhash64(longest.shingle, {_SIZE_CLASS}), node) AS home"
    keyed_nodes = candidates.join(nodes.drop("prefix", "digest"), "node").selectExpr(
        "* EXCEPT (longest)", blocking_key
    )
    return _assign_blocks(keyed_nodes, similarity, workspace)


def _build_postings(members: DataFrame, percent: int, *block_columns: str) -> DataFrame:
    """Aggregate filter bounds for each shared prefix shingle and block, over the nodes that contain the shingle."""
    return group_and_aggregate(
        members.selectExpr("*", "explode(shared) AS shingle"),
        ["shingle", "block", *block_columns],
        "count(*) AS n_nodes",
        "min(size) AS smallest",
        "max(size) AS largest",
        "max(suffix) AS suffix",
        f"min(size - size * {100 - percent} DIV 100 - suffix) AS matches",
    )


def _find_candidate_tiles(
    left: DataFrame,
    right: DataFrame,
    percent: int,
    pair_condition: str = _UNIQUE_PAIR_CONDITION,
) -> DataFrame:
    """Join two sets of postings and return the block pairs that pass the size and prefix filters."""
    join_condition = f"""
        a.shingle = b.shingle AND ({pair_condition})
        AND 100 * a.largest >= {percent} * b.smallest AND 100 * b.largest >= {percent} * a.smallest"""
    min_overlap = (
        f"({percent} * (a.smallest + b.smallest) + {99 + percent}) DIV {100 + percent}"
    )
    match_counts = group_and_aggregate(
        left.alias("a").join(right.alias("b"), expr(join_condition)),
        ["a.block AS left_block", "b.block AS right_block"],
        "count(*) AS matches",
        f"min(greatest(least(a.matches, b.matches), {min_overlap} - greatest(a.suffix, b.suffix))) AS needed",
    )
    return match_counts.filter("matches >= needed").select("left_block", "right_block")


def _add_shingle_sets(batches: Batches, similarity: SimilarityConfig) -> Iterator[dict]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = [similarity.shingles(text) for text in batch["text"].to_pylist()]
        yield dict(zip(batch.column_names, batch.columns)) | {"shingles": shingle_sets}


def _build_block_replicas(
    texts: DataFrame, members: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per block replica referenced by a tile, with its nodes and their full shingle sets."""
    block_refs = tiles.selectExpr(
        "stack(2, left_block, left_replica, right_block, right_replica) AS (block, replica)"
    )
    required_members = members.join(
        group_and_aggregate(block_refs, ["block"], "max(replica) AS last_replica"),
        "block",
    )
    fields = ["node", "copies", "suffix", "shared"]
    member_texts = first_per_key(
        texts.join(required_members, "doc_key"), ["doc_key"], "node"
    )
    schema = """
        block bigint, last_replica bigint, node bigint, copies bigint, suffix bigint, shared array<bigint>,
        shingles array<bigint>"""
    shingle_sets = map_batches(
        member_texts.select("block", "last_replica", "text", *fields),
        _add_shingle_sets,
        schema,
        similarity,
    )
    replicas = shingle_sets.selectExpr(
        "*", "explode(sequence(0, last_replica)) AS replica"
    )
    return replicas.groupBy("block", "replica").agg(
        collect_list(struct(*fields, "shingles")).alias("nodes")
    )


class _Block(NamedTuple):
    node: np.ndarray
    copies: np.ndarray
    suffix: np.ndarray
    shared: np.ndarray
    shingles: np.ndarray

    @classmethod
    def read(cls, nodes: pa.ListScalar) -> "_Block":
        return cls(
            *(field.to_numpy(zero_copy_only=False) for field in nodes.values.flatten())
        )


def _set_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.array([len(members) for members in sets])


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of intersection sizes between every left set and every right set."""
    values = [np.concatenate(left), np.concatenate(right)]
    common = np.intersect1d(*map(distinct, values), assume_unique=True)

    def iter_incidence_chunks(sets, members):
        columns, is_common = search_sorted(common, members)
        rows = np.repeat(np.arange(len(sets)), _set_sizes(sets))[is_common]
        columns = columns[is_common]
        for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
            matrix = np.zeros(
                (len(sets), min(_COLUMNS_PER_PRODUCT, len(common) - start)), np.float32
            )
            in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    total = np.zeros((len(left), len(right)))
    for left_chunk, right_chunk in zip(
        iter_incidence_chunks(left, values[0]), iter_incidence_chunks(right, values[1])
    ):
        total += left_chunk @ right_chunk.T
    return total


def _compute_adjacency(left: _Block, right: _Block, percent: int) -> np.ndarray:
    """Return a boolean matrix of the left and right node pairs that meet the similarity threshold.

    Shingles common to two sets but not to their prefixes all lie in the suffix of one set. The prefix overlap must
    therefore be at least the required overlap minus the longer suffix, so each prefix extension requires one more match.
    """
    sizes = _set_sizes(left.shingles), _set_sizes(right.shingles)
    min_overlap = -(-percent * np.add.outer(*sizes) // (100 + percent))
    adjacency = np.not_equal.outer(left.node, right.node) & (
        np.minimum.outer(*sizes) >= min_overlap
    )
    adjacency &= _intersection_sizes(
        left.shared, right.shared
    ) >= min_overlap - np.maximum.outer(left.suffix, right.suffix)
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    if len(rows):
        cells = np.ix_(rows, columns)
        adjacency[cells] &= (
            _intersection_sizes(left.shingles[rows], right.shingles[columns])
            >= min_overlap[cells]
        )
    return adjacency


def _find_tile_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest node id reachable within a tile from each left and right node, by label propagation."""
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        previous_left = left
        left = np.minimum(left, np.where(adjacency, right, left[:, None]).min(axis=1))
        if np.array_equal(previous_left, left):
            return left, right


def _verify(batches: Batches, percent: int) -> Iterator[dict]:
    """For each matched node in each tile, yield its root within the tile and the number of rows it matches."""
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for left_nodes, right_nodes in zip(batch["left_nodes"], batch["right_nodes"]):
            left = _Block.read(left_nodes)
            right = _Block.read(right_nodes) if right_nodes.is_valid else left
            adjacency = _compute_adjacency(left, right, percent)
            left_roots, right_roots = _find_tile_roots(adjacency, left.node, right.node)
            results.append(np.stack([left.node, left_roots, adjacency @ right.copies]))
            if right is not left:
                results.append(
                    np.stack([right.node, right_roots, left.copies @ adjacency])
                )
        rows = np.hstack(results)
        yield dict(zip(("node", "root", "links"), rows[:, rows[2] > 0]))


def _verify_tiles(
    texts: DataFrame,
    members: DataFrame,
    tiles: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Join each tile to the shingle sets of its two blocks and verify its candidate pairs."""
    replica_exprs = [
        f"row_number() OVER (PARTITION BY {this_side}_block ORDER BY {other_side}_block) DIV {_TILES_PER_REPLICA} AS {this_side}_replica"
        for this_side, other_side in (("left", "right"), ("right", "left"))
    ]
    joined = tiles = workspace.table(tiles.selectExpr("*", *replica_exprs))
    blocks = _build_block_replicas(texts, members, tiles, similarity).hint("merge")
    for side in ("left", "right"):
        join_keys = [f"{side}_block", f"{side}_replica"]
        joined = joined.join(blocks.toDF(*join_keys, f"{side}_nodes"), join_keys)
    joined = joined.selectExpr(
        "left_nodes", "IF(left_block = right_block, NULL, right_nodes) AS right_nodes"
    )
    return workspace.table(
        map_batches(
            joined,
            _verify,
            "node bigint, root bigint, links bigint",
            similarity.percent,
        )
    )


def _find_all_edges(
    texts: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    postings = _build_postings(members, similarity.percent)
    return _verify_tiles(
        texts,
        members,
        _find_candidate_tiles(postings, postings, similarity.percent),
        similarity,
        workspace,
    )


def _precluster_dense_groups(
    texts: DataFrame,
    dense_members: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return ``node`` and ``root`` for components of at least one block, found by verifying a few tiles per dense group.

    The blocks of each blocking key form a binary tree. Each block is compared with its parent, and the root blocks of
    all trees are compared with each other.
    """
    root_postings = _build_postings(
        dense_members.filter("part = 0"), similarity.percent
    )
    parent_tiles = dense_members.filter("part > 0").selectExpr(
        "block AS left_block", "xxhash64(home, part DIV 2) AS right_block"
    )
    tiles = parent_tiles.distinct().union(
        _find_candidate_tiles(root_postings, root_postings, similarity.percent)
    )
    components = connected_components(
        _verify_tiles(texts, dense_members, tiles, similarity, workspace), workspace
    )
    sizes = group_and_aggregate(
        components.join(dense_members, "node"),
        ["root"],
        "count(*) AS n_nodes",
        f"{_block_count_expr(similarity)} AS load",
    )
    large_components = workspace.table(sizes.filter("load >= 1"))
    edges = hot_key_join(components, large_components, ["root"], "n_nodes").select(
        "node", "root"
    )
    return workspace.table(
        edges.union(large_components.selectExpr("root AS node", "root"))
    )


def _find_spanning_edges(
    texts: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return edges with the same components as :func:`_find_all_edges`, skipping only pairs known to be connected."""
    dense_members = members.filter(f"n_blocks > {similarity.crowd_blocks}")
    if dense_members.isEmpty():
        return _find_all_edges(texts, members, similarity, workspace)
    preclustered = _precluster_dense_groups(texts, dense_members, similarity, workspace)
    keyed_nodes = members.drop("n_blocks", "part", "block").join(
        preclustered, "node", "left"
    )
    keyed_nodes = keyed_nodes.withColumn(
        "home", expr(f"IF(root IS NULL, home, xxhash64(root, {_SIZE_CLASS}))")
    )
    members = _assign_blocks(keyed_nodes, similarity, workspace)

    postings = _build_postings(members, similarity.percent, "root")
    unclustered = postings.filter("root IS NULL")
    clustered = postings.filter("root IS NOT NULL")
    probe_postings = postings.join(
        clustered.selectExpr("shingle", "root AS other").distinct(), "shingle"
    )
    cross_cluster_tiles = _find_candidate_tiles(
        probe_postings.filter("root IS NULL OR root < other"),
        clustered,
        similarity.percent,
        "a.other = b.root",
    )
    edges = _verify_tiles(
        texts,
        members,
        _find_candidate_tiles(unclustered, unclustered, similarity.percent).union(
            cross_cluster_tiles
        ),
        similarity,
        workspace,
    )
    return union_by_name(edges, preclustered)


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``doc_key``, set ``size``, component representative (``first``) and, optionally, ``n_links``."""
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    counters = _count_shingles(texts, similarity)
    schema = "doc_key struct<doc_id: bigint, text_hash: bigint>, size bigint, digest binary, prefix array<bigint>"
    with Workspace() as workspace:
        signatures = map_batches(
            texts, _compute_signatures, schema, similarity, counters
        )
        signatures = workspace.table(
            signatures.withColumn("node", monotonically_increasing_id())
        )
        counters.unpersist()
        distinct_sets = group_and_aggregate(
            signatures.filter("size > 0"),
            ["digest"],
            "min(node) AS node",
            "count(*) AS copies",
            "min(struct(doc_key.doc_id IS NULL AS unnamed, doc_key)) AS first",
        )
        nodes = signatures.join(distinct_sets.drop("digest"), "node").selectExpr(
            "*", "size - size(prefix) AS suffix"
        )
        nodes = workspace.table(nodes)

        find_edges = _find_all_edges if count_links else _find_spanning_edges
        edges = find_edges(
            texts,
            _build_block_members(nodes, similarity, workspace),
            similarity,
            workspace,
        )
        nodes_with_roots = workspace.table(
            nodes.join(connected_components(edges, workspace), "node", "left")
            .join(
                group_and_aggregate(edges, ["node"], "sum(links) AS links"),
                "node",
                "left",
            )
            .selectExpr(
                "digest",
                "copies",
                "first",
                "coalesce(root, node) AS root",
                "coalesce(links, 0) AS links",
            )
        )
        components = workspace.table(
            group_and_aggregate(
                nodes_with_roots,
                ["root"],
                "min(first).doc_key AS first",
                "count(*) AS n_nodes",
            )
        )
        labelled_nodes = workspace.table(
            hot_key_join(
                nodes_with_roots.drop("first"), components, ["root"], "n_nodes"
            )
        )
        labelled_docs = hot_key_join(
            signatures.select("doc_key", "size", "digest"),
            labelled_nodes,
            ["digest"],
            "copies",
        )
        empty_docs = signatures.filter("size = 0").selectExpr(
            "doc_key", "size", "0L AS n_links", "doc_key AS first"
        )
        clusters = labelled_docs.selectExpr(
            "doc_key", "size", "links + copies - 1 AS n_links", "first"
        ).union(empty_docs)
        return stored(clusters if count_links else clusters.drop("n_links"))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts the other rows that it
    matches directly. Texts are split on ASCII whitespace, A-Z are lower-cased, and nothing is truncated. A null or
    blank text matches nothing. Every row is a separate document, even if the row or its id is duplicated; a component
    id is null only if all of its ids are null. Other columns are ignored. Empty input returns no rows.

    Counting links compares every pair of distinct near-duplicates. With ``count_links=False``, ``n_links`` is omitted
    and the same components are found without comparing members of a large dense group that are already connected.
    """
    clusters = _cluster_documents(docs, similarity, count_links)
    link_columns = ["n_links"] if count_links else []
    return clusters.selectExpr(
        "doc_key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        *link_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Keep one row, with all its columns, from each component of :func:`find_near_duplicates`.

    The row with the smallest id is kept; ties are broken by text hash, then by row hash. Up to ``broadcast_rows``
    documents can be dropped without shuffling the rest. Heavily repeated rows are deduplicated within each task first.
    """
    clusters = _cluster_documents(docs, similarity, count_links=False).filter(
        "size > 0"
    )
    keep_flags = group_and_aggregate(
        clusters, ["doc_key"], "count(*) AS copies", "bool_or(doc_key = first) AS stays"
    )
    duplicate_keys = stored(keep_flags.filter("copies > 1 OR NOT stays"))
    rows = docs.selectExpr(f"{DOC_KEY} AS doc_key", "struct(*) AS row")
    unique_rows = broadcast_or_salted_join(
        rows, duplicate_keys, ["doc_key"], "copies", "left", broadcast_rows
    ).filter("stays IS NULL")
    repeated_rows = broadcast_or_salted_join(
        rows,
        duplicate_keys.filter("stays"),
        ["doc_key"],
        "copies",
        "inner",
        broadcast_rows,
    )
    return union_by_name(
        unique_rows, first_per_key(repeated_rows, ["doc_key"], "xxhash64(string(row))")
    ).select("row.*")
