"""Reference implementations of the jobs in plain DuckDB SQL.

Tests compare job output against these queries, which favor obvious correctness over performance.
Each file is one ``SELECT`` that references the input tables and other query files by name.
Columns that hold run timestamps or implementation-defined values are omitted.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_QUERIES = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def has_statement(name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return name in _QUERIES


def statement(name: str) -> str:
    """Build a complete SQL statement over the input tables, with its dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _QUERIES[current])
        dependencies[current] = [source for source in sources if source in _QUERIES]
        pending += [
            source for source in dependencies[current] if source not in dependencies
        ]
    ctes = (
        f"{n} AS (\n{_QUERIES[n]})"
        for n in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
