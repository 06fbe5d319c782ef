"""Load the reference SQL (DuckDB dialect) stored alongside each query.

A SQL file can read the input tables by name and the results of other files declared in a
`-- uses:` line. Tests validate each query's output against its reference SQL.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the contents of each SQL file, keyed by file stem."""
    files = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            node for dep in direct_deps for node in [*resolve_dependencies(dep), dep]
        )
    )


def build_standalone_sql(name: str) -> str:
    """Build a statement that reads only the input tables by inlining its dependencies as CTEs."""
    cte_names = [*resolve_dependencies(name), name]
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{statements()[cte]})" for cte in cte_names
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
