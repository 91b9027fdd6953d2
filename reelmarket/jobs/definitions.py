"""Reference implementations of the jobs in plain DuckDB SQL over the raw tables.

The queries in ``sql`` favor clarity over scalability, and the tests compare job output against
them. Each file defines one relation named after the file. A ``-- uses: a, b`` line declares its
dependencies on other files.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = (Path(__file__).parent / "sql").rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> set[str]:
    """Return the names of all defined relations."""
    return set(_load_sql_files())


def build_query(name: str) -> str:
    """Build a standalone query for a relation, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS (\n{_load_sql_files()[relation]})"
        for relation in _resolve_dependencies(name)
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    relation
                    for dep in direct_deps
                    for relation in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
