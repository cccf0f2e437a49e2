"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package stores them in its `sql` directory. They define a query's expected result without
any scaling optimizations, and the tests compare the two implementations. A `-- uses: a, b`
directive on the first line makes statements `a` and `b` available as CTEs.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _texts() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the transitive dependencies of `sql` in topological order."""
    header = sql.lstrip().partition("\n")[0]
    if not header.startswith(_USES_DIRECTIVE):
        return []
    direct_deps = [
        name.strip() for name in header.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_texts()[name]), name]
        )
    )


def prepend_ctes(sql: str) -> str:
    """Return `sql` with its dependencies prepended as common table expressions."""
    ctes = [f"{name} AS (\n{_texts()[name]})" for name in _resolve_dependencies(sql)]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load the named statement, ready to run against the four source tables."""
    return prepend_ctes(_texts()[name])
