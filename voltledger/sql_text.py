"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each is stored in a ``sql`` folder next to the corresponding Spark code. They are written for
clarity rather than scale, and the tests compare the Spark results against them. A ``-- uses: a, b``
directive includes other statements as CTEs of the same name.
"""

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    all_deps = [
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def statement(name: str) -> str:
    """Build a complete query over the input tables, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_statements()[cte_name]}\n)"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
