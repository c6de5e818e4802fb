"""Reference SQL definitions of each dataset, not optimized for scale.

The statements use the DuckDB dialect and live in ``sql`` folders next to the Spark code. They are
a concise specification that analysts can read and that the tests compare the Spark code against.
A statement references staging tables and other statements by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return all SQL statements, keyed by dataset name."""
    files = sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    dependencies: dict[str, None] = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name]):
        if source in statements() and source not in dependencies:
            dependencies.update(dict.fromkeys([*resolve_dependencies(source), source]))
    return list(dependencies)


def build_standalone_sql(name: str) -> str:
    """Build a query that reads only staging tables, inlining the dataset's dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in [*resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
