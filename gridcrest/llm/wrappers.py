"""Extract the main text of web pages using wrapper induction.

Each host's pages are clustered into layouts by their frame (the set of container labels), and one representative page
per layout is chosen as the seed. Every page is aligned with its seed and votes on whether each node's text matches.
Spark aggregates the votes into the layout's wrapper: constant nodes form the template, and the container with the most
varying text is the content slot. Tags and class names that suggest boilerplate only reduce a text's weight in the vote.
A host's pages are never collected into one task; only its distinct frames are.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from gridcrest.frames import group_and_aggregate, first_per_key, union_by_name
from gridcrest.llm import layout
from gridcrest.llm.arrays import Batches, map_batches, slice_batches
from gridcrest.llm.corpus import Workspace, hot_key_join, stored

_HOST_EXPR = r"coalesce(lower(regexp_extract(url, r'^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)')), '')"

# A layout is identified by the frame of its cluster leader.
_LAYOUT_KEYS = ["host", "layout"]

# Minimum number of distinct pages needed to distinguish template text from chance repetition.
MIN_PAGES = 5

# Pages can share a line by chance, so a container with mostly varying text also gets credit for its constant text.
# The credit decreases as more pages vote.
_SLOT_WEIGHT_EXPR = "weight * (1 + IF(varying_mass > constant_mass, constant_mass / varying_mass / matched / matched, 0))"
_COUNT_COLUMNS = ("matched", "same", "varying_mass", "constant_mass")


def _parse_page_batches(batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches, "html", 4 << 20):
        pages = map(layout.read_layout, batch["html"].to_pylist())
        parsed_columns = zip(
            *(
                (
                    "\n".join(sorted(layout.get_container_labels(page))),
                    *layout.serialize_layout(page),
                )
                for page in pages
            )
        )
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "html"
        }
        yield passthrough_columns | dict(
            zip(("frame", "skeleton", "lines"), parsed_columns)
        )


def _parse_pages(pages: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Parse each page into its ``host``, ``frame`` (one label per line), ``skeleton`` and text ``lines``."""
    rows = pages.selectExpr(
        *passthrough_exprs, f"{_HOST_EXPR} AS host", "string(html) AS html"
    ).selectExpr(
        "*",
        "int(log(4, 1 + coalesce(octet_length(html), 0))) AS size_class",
        "xxhash64(html) AS draw",
    )
    schema = f"{rows.drop('html').schema.toDDL()}, frame string, skeleton string, lines string"
    return map_batches(rows, _parse_page_batches, schema)


def _find_nearest_leader(
    labels: frozenset[str],
    leaders_by_label: dict[str, list[tuple[str, frozenset[str]]]],
) -> str | None:
    """Return the leader frame with the highest Jaccard similarity to ``labels``, or ``None`` if none exceeds 0.5."""
    # Prefix filtering: a qualifying leader shares a label with any half of the frame, so only probe the rarer half.
    rare_labels = sorted(
        labels, key=lambda label: len(leaders_by_label.get(label, ()))
    )[: (len(labels) + 1) // 2]
    candidates = {
        leader for label in rare_labels for leader in leaders_by_label.get(label, ())
    }
    similarities = (
        (len(labels & leader_labels) / len(labels | leader_labels), frame)
        for frame, leader_labels in candidates
    )
    similarity, frame = max(similarities, default=(0, None))
    return frame if similarity > 0.5 else None


def _cluster_frame_batches(batches: Batches, may_found: bool) -> Iterator[dict]:
    last_host, leaders_by_label = None, {}
    for batch in batches:
        layouts = []
        for host, frame, is_leader in zip(
            *(batch[name].to_pylist() for name in ("host", "frame", "founds"))
        ):
            if host != last_host:
                last_host = host
                leaders_by_label = defaultdict(list)
            labels = frozenset(frame.split("\n"))
            nearest_leader = (
                None if is_leader else _find_nearest_leader(labels, leaders_by_label)
            )
            if is_leader or (may_found and not nearest_leader):
                for label in labels:
                    leaders_by_label[label].append((frame, labels))
            layouts.append(nearest_leader or frame)
        yield {name: batch[name] for name in ("host", "frame", "n_pages")} | {
            "layout": layouts
        }


def _assign_layouts(frames: DataFrame, may_found: bool) -> DataFrame:
    """Assign each frame a ``layout``: its own if it is a leader (``founds``), otherwise its host's nearest leader.

    A frame with no similar leader gets its own layout. If ``may_found`` is true, it also becomes a leader that less
    frequent frames can be assigned to.
    """
    sorted_frames = frames.repartition("host").sortWithinPartitions(
        "host", desc("founds"), desc("n_pages"), "frame"
    )
    return map_batches(
        sorted_frames,
        _cluster_frame_batches,
        "host string, frame string, n_pages bigint, layout string",
        may_found,
    )


def _join_layouts(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    return hot_key_join(pages, layouts, ["host", "frame"], "n_pages", "left").drop(
        "frame", "n_pages"
    )


def _select_seeds(pages: DataFrame) -> DataFrame:
    """Return each layout's page count and, if it has several pages, a seed skeleton from its most common size class."""
    size_counts = group_and_aggregate(
        pages, [*_LAYOUT_KEYS, "size_class"], "count(*) AS n_pages"
    )
    modal_size_expr = (
        "max(struct(size_class > 0, n_pages, size_class)).size_class AS size_class"
    )
    layouts = group_and_aggregate(
        size_counts, _LAYOUT_KEYS, "sum(n_pages) AS n_pages", modal_size_expr
    )
    seed_pages = first_per_key(pages, [*_LAYOUT_KEYS, "size_class"], "draw").join(
        layouts, [*_LAYOUT_KEYS, "size_class"]
    )
    return seed_pages.selectExpr(
        *_LAYOUT_KEYS, "n_pages", "IF(n_pages > 1, skeleton, NULL) AS seed"
    )


def _align_to_seeds(
    batch: pa.RecordBatch,
) -> Iterator[tuple[layout.Block, dict[int, tuple[int, bool]]]]:
    """Yield each page's layout tree and a map from each matched ``id(block)`` to ``(seed node index, same text)``."""
    seed_cache = {}
    for skeleton, lines, seed_skeleton in zip(
        *(batch[name].to_pylist() for name in ("skeleton", "lines", "seed"))
    ):
        page = layout.deserialize_layout(skeleton, lines)
        if seed_skeleton is None:
            yield page, {}
            continue
        if seed_skeleton not in seed_cache:
            seed = layout.deserialize_layout(seed_skeleton)
            seed_cache[seed_skeleton] = seed, {
                id(node): index for index, node in enumerate(seed.walk())
            }
        seed, node_indices = seed_cache[seed_skeleton]
        pairs = layout.align_trees(page, seed)[1]
        yield page, {
            id(block): (node_indices[id(node)], block.digest == node.digest != 0)
            for block, node in pairs
        }


def _count_node_votes(batches: Batches) -> Iterator[dict]:
    """Count votes per layout and seed node.

    A page whose matched leaves all equal the seed's is skipped, since a duplicate of the seed adds no evidence.
    """
    for batch in slice_batches(batches, "skeleton", 4 << 20):
        counts = {name: Counter() for name in (*_COUNT_COLUMNS, "weight")}
        for host, frame, (page, matches) in zip(
            *(batch[name].to_pylist() for name in _LAYOUT_KEYS), _align_to_seeds(batch)
        ):
            leaves = list(layout.leaves_by_container(page))
            same_text_ids = {
                block_id for block_id, (_, is_same) in matches.items() if is_same
            }
            if len(same_text_ids) == sum(id(leaf) in matches for _, leaf, _ in leaves):
                continue
            for node_index, is_same in matches.values():
                counts["matched"][host, frame, node_index] += 1
                counts["same"][host, frame, node_index] += is_same
            for container, leaf, weight in leaves:
                if id(container) in matches:
                    node_key = (host, frame, matches[id(container)][0])
                    is_varying = id(leaf) not in same_text_ids
                    counts["varying_mass" if is_varying else "constant_mass"][
                        node_key
                    ] += leaf.mass
                    counts["weight"][node_key] += weight * is_varying
        keys = list(counts["matched"])
        sums = {
            name: [counter[key] for key in keys] for name, counter in counts.items()
        }
        yield {
            name: [key[index] for key in keys]
            for index, name in enumerate([*_LAYOUT_KEYS, "node"])
        } | sums


def _induce_from_parsed(parsed_pages: DataFrame, min_pages: int) -> DataFrame:
    # A node is constant if its text matches the seed's in at least min_pages pages (including the seed), 25% of the
    # layout's voting pages, and 80% of the pages that contain the node.
    is_constant_expr = (
        f"n.same >= greatest({min_pages - 1}, 0.25 * n_voters, 0.8 * n.matched)"
    )
    pages = parsed_pages.filter("host != ''").selectExpr(
        "host", "size_class", "draw", "frame", "skeleton", "'' AS lines"
    )
    with Workspace() as workspace:
        is_leader_expr = f"count(DISTINCT xxhash64(skeleton)) >= {min_pages} AS founds"
        frames = group_and_aggregate(
            pages, ["host", "frame"], "count(*) AS n_pages", is_leader_expr
        )
        pages = _join_layouts(
            pages, workspace.table(_assign_layouts(frames, may_found=True))
        )
        seeds = workspace.table(_select_seeds(pages))
        seeded_pages = hot_key_join(
            pages, seeds.filter("seed IS NOT NULL"), _LAYOUT_KEYS, "n_pages"
        )
        schema = f"host string, layout string, node int, {' bigint, '.join(_COUNT_COLUMNS)} bigint, weight double"
        sum_exprs = (f"sum({name}) AS {name}" for name in (*_COUNT_COLUMNS, "weight"))
        layouts = group_and_aggregate(
            group_and_aggregate(
                map_batches(seeded_pages, _count_node_votes, schema),
                [*_LAYOUT_KEYS, "node"],
                *sum_exprs,
            ),
            _LAYOUT_KEYS,
            "max(matched) AS n_voters",
            "max(constant_mass) AS most_constant",
            f"min(struct(-{_SLOT_WEIGHT_EXPR} AS lightness, node, varying_mass, constant_mass)) AS best",
            "collect_list(IF(same > 0, struct(node, same, matched), NULL)) AS repeated",
        )
        constant_nodes_expr = f"filter(repeated, n -> {is_constant_expr} AND best.varying_mass > best.constant_mass)"
        wrappers = layouts.filter("10 * best.varying_mass > most_constant").selectExpr(
            *_LAYOUT_KEYS,
            "best.node AS slot",
            f"sort_array({constant_nodes_expr}.node) AS template",
        )
        return stored(seeds.join(wrappers, _LAYOUT_KEYS, "left"))


def induce_wrappers(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Learn one wrapper per ``host`` and ``layout`` from the ``url`` and ``html`` of all pages. Each row holds
    ``n_pages``, the ``seed``, and the indices of the ``slot`` and ``template`` nodes.

    A line must appear in ``min_pages`` pages to count as template, and a frame needs that many distinct pages to get
    its own layout when a similar one exists. Ties for the slot go to the first container. A layout has no slot if it
    has a single page or almost no varying text. It has no template if most of the slot is also constant, since its
    pages are then versions of the same article. Duplicate rows each vote, unless they duplicate the seed. Pages without
    a host are ignored, and empty input produces no rows.
    """
    with Workspace() as workspace:
        return _induce_from_parsed(
            workspace.table(_parse_pages(pages).drop("lines")), min_pages
        )


def _extract_text_batches(batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches, "lines", 4 << 20):
        texts = []
        methods = []
        slots = batch["slot"].to_pylist()
        templates = batch["template"].to_pylist()
        for (page, matches), slot, template in zip(
            _align_to_seeds(batch), slots, templates
        ):
            slot_block = next(
                (
                    block
                    for block in page.walk()
                    if matches.get(id(block), (-1,))[0] == slot
                ),
                None,
            )
            leaves = layout.extract_article_blocks(
                page, slot_block or layout.find_main_container(page)
            )
            template_matches = {(node_index, True) for node_index in template or ()}
            texts.append(
                "\n".join(
                    leaf.text
                    for leaf in leaves
                    if matches.get(id(leaf)) not in template_matches
                )
            )
            methods.append("wrapper" if slot_block else "fallback")
        yield {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "found_by": methods,
        }


def extract_text(
    pages: DataFrame, wrappers: DataFrame | None = None, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``: the slot minus the template, one line per block.

    Blocks inside the slot that are marked up as a menu, footer, sidebar, notice, ad, form or comment are also dropped.
    A page with no host, no wrapper or no matching slot falls back to the container with the highest text weight, and
    its ``found_by`` is ``fallback`` instead of ``wrapper``. Pages are parsed once, in full, and a null or empty page
    produces empty text. Duplicate rows and null IDs are preserved, and other columns are ignored. Empty input produces
    no rows. If ``wrappers`` is not given, they are learned from these pages as in :func:`induce_wrappers`. Each page
    uses the wrapper from its host with the most similar frame.
    """
    parsed_pages = stored(
        _parse_pages(pages, "bigint(page_id) AS page_id", "string(url) AS url")
    )
    wrappers = (
        _induce_from_parsed(parsed_pages, min_pages) if wrappers is None else wrappers
    ).filter("slot IS NOT NULL")
    frames = union_by_name(
        wrappers.selectExpr("host", "layout AS frame", "true AS founds"),
        parsed_pages.filter("host != ''").selectExpr(
            "host", "frame", "false AS founds"
        ),
    )
    frames = group_and_aggregate(
        frames,
        ["host", "frame"],
        "count_if(NOT founds) AS n_pages",
        "any(founds) AS founds",
    )
    pages_with_layouts = _join_layouts(
        parsed_pages, stored(_assign_layouts(frames, may_found=False))
    )
    pages_with_wrappers = hot_key_join(
        pages_with_layouts, wrappers, _LAYOUT_KEYS, "n_pages", "left"
    )
    return map_batches(
        pages_with_wrappers,
        _extract_text_batches,
        "page_id bigint, url string, text string, found_by string",
    )
