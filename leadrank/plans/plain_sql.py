"""DuckDB SQL reference implementations, used to verify query results independently.

A file's first line may declare other files that it reads as tables: ``-- uses: name, name``.
"""

from __future__ import annotations

from pathlib import Path

USES_DIRECTIVE = "-- uses:"
SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load a SQL file and its transitive dependencies, in dependency order."""
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    if sql.startswith(USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(","):
            dependencies |= _load_with_dependencies(dependency.strip())
    return dependencies | {name: sql}
