"""Reference DuckDB SQL for validating query results on data that fits on one machine.

Each statement is a file in the ``sql`` folder next to its query, written for clarity rather than
speed. It reads the data folder's tables by name, and may depend on other statements, which
it declares in a line such as ``-- uses: clean_orders, merge_order_master``.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_statement(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _parse_dependencies(statement: str) -> list[str]:
    return [
        name.strip() for names in _USES.findall(statement) for name in names.split(",")
    ]


def with_dependencies(statement: str) -> str:
    """Make a statement self-contained by prepending its transitive dependencies as CTEs."""
    graph = {}
    pending = _parse_dependencies(statement)
    while pending:
        name = pending.pop()
        graph[name] = _parse_dependencies(_read_statement(name))
        pending += graph[name]
    if not graph:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{_read_statement(name)})"
        for name in TopologicalSorter(graph).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def has_spec(name: str) -> bool:
    """Return whether a SQL spec with the given name exists."""
    return any(_PACKAGE.glob(f"*/sql/{name}.sql"))


def load_spec(name: str) -> str:
    """Load the named SQL spec with its dependencies inlined."""
    return with_dependencies(_read_statement(name))
