"""Reference SQL, in DuckDB's dialect, that defines each query's expected result without regard for scale.

`sql/<query>.sql` reads the input tables by name, along with the views in `sql/views`. The tests
validate each query against its reference statement.
"""

from __future__ import annotations

import re
from importlib.resources import files

from forkline.functions.text import MISSING_MARKERS

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_TRIM_SQL = r"regexp_replace(\1, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
_NUMBER_PATTERN = r"[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"

# Macros that the statements can apply to a column name, mapped to their SQL expansions.
_SQL_MACROS = {
    "is_missing": rf"(\1 IS NULL OR \1 IN ({_MISSING_MARKERS_SQL}))",
    "number_in": (
        f"(CASE WHEN regexp_full_match({_TRIM_SQL}, '{_NUMBER_PATTERN}') AND isfinite(try_cast({_TRIM_SQL} AS DOUBLE))"
        f" THEN try_cast({_TRIM_SQL} AS DOUBLE) END)"
    ),
    # DuckDB lowercases one character at a time; Unicode has special casing rules for dotted I and final sigma.
    "folded": (
        rf"lower(regexp_replace(replace(regexp_replace({_TRIM_SQL}, '[ \\t\\r\\n]+', ' ', 'g'),"
        r" 'İ', 'i' || chr(775)), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
    ),
}


def _read(*path_parts: str) -> dict[str, str]:
    entries = files(__package__).joinpath(*path_parts).iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> dict[str, str]:
    """Return the views that the SQL depends on, directly or transitively, in topological order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
        if name in views:
            dependencies |= {
                **_resolve_view_dependencies(views[name], views),
                name: views[name],
            }
    return dependencies


def build_statements() -> dict[str, str]:
    """Build a self-contained statement for each query that has reference SQL."""
    views, statements = _read("sql", "views"), {}
    for name, sql in sorted(_read("sql").items()):
        ctes = ",\n".join(
            f"{view} AS MATERIALIZED (\n{body})"
            for view, body in _resolve_view_dependencies(sql, views).items()
        )
        statement = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
        for macro, expansion in _SQL_MACROS.items():
            statement = re.sub(rf"\b{macro}\(([\w.]+)\)", expansion, statement)
        statements[name] = statement
    return statements
