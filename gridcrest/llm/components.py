"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from gridcrest.frames import group_and_aggregate, lookup_join
from gridcrest.llm.corpus import Workspace


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = group_and_aggregate(
        endpoints, ["node"], "sum(points) AS points", "count(*) AS degree"
    )
    return degrees.filter("points > 0 AND degree > 1").count() == 0


def _contract_stars(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Reconnect each node's smaller neighbours (small-star), then its larger ones (large-star), to its minimum neighbour.

    The centre of a large star is a hot key in both joins, so they are salted unless they are broadcast.
    """
    small_star_join = lookup_join(
        edges, group_and_aggregate(edges, ["node"], "min(root) AS smallest"), ["node"]
    )
    edges = workspace.table(
        small_star_join.selectExpr(
            "IF(root = smallest, node, root) AS node", "smallest AS root"
        )
    )
    min_neighbours = group_and_aggregate(
        edges, ["node"], "min(root) AS smallest"
    ).withColumnRenamed("node", "root")
    large_star_join = lookup_join(edges, min_neighbours, ["root"], "left")
    return large_star_join.selectExpr(
        "node", "coalesce(smallest, root) AS root"
    ).distinct()


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``root``, map every non-minimum node to its component's minimum node.

    No step increases the edge count or collects a node's neighbours, so components can be arbitrarily large. The number
    of iterations is logarithmic in the length of the longest chain.
    """
    edges = workspace.table(
        edges.select("node", "root").filter("node > root").distinct()
    )
    while not _has_converged(edges):
        edges = workspace.table(_contract_stars(edges, workspace))
    return edges
