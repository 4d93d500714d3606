"""Reference SQL implementations of the jobs, for DuckDB.

Each query is stored in a ``sql`` folder next to the jobs, is named after its result, and reads the
input tables as views. They are written for clarity, not for scale: tests compare job output against
them. A first line of ``-- uses: a, b`` includes the named queries as CTEs.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

_PACKAGES = ("wattloom.plans", "wattloom.streaming")
_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    paths = [
        path for package in _PACKAGES for path in (files(package) / "sql").iterdir()
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    first_line = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def has_sql(name: str) -> bool:
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a self-contained query with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
