"""Registry of named queries, with equivalent DuckDB SQL for those that can be expressed in SQL."""

import inspect
import re
from collections.abc import Callable
from graphlib import TopologicalSorter
from importlib import resources

from pyspark.sql import DataFrame

from gridcrest.plans import (
    backtests,
    dashboard,
    forecasts,
    landing,
    layers,
    loading,
    profiles,
    quality,
    savings,
    streams,
    tails,
)

QUERY_MODULES = (
    landing,
    loading,
    layers,
    quality,
    profiles,
    forecasts,
    tails,
    backtests,
    savings,
    dashboard,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def load_sql_statements() -> dict[str, str]:
    """Load the statements in ``sql/``, keyed by file stem. Each may reference input tables and other statements."""
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def build_standalone_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its transitive dependencies inlined as CTEs."""
    statements = load_sql_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = [source for source in sources if source in statements]
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
