"""Reference SQL definitions for validating job output with DuckDB.

Each definition lives in a ``sql`` directory next to the job's code. It references input tables by
name and declares dependencies on other definitions with ``-- uses:``. A ``-- varies:`` directive
declares a named variant of a result, with one definition substituted for another.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_VARIANT_DIRECTIVE = re.compile(
    r"^-- varies: (\w+) is (\w+) with (\w+) as (\w+)", re.MULTILINE
)


def list_definition_names() -> list[str]:
    """Return the names of all SQL definitions, including helpers."""
    return sorted(_SQL_FILES)


def build_duckdb_sql(name: str, **overrides: str) -> str:
    """Build a self-contained query for the named result, applying any definition overrides."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[overrides.get(cte_name, cte_name)].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        for variant, base, new, old in _VARIANT_DIRECTIVE.findall(sql):
            ctes[variant] = build_duckdb_sql(base, **{old: new})
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
