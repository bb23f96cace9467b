"""Reference DuckDB SQL that the tests use to verify query results.

Each statement is a file in the `sql` directory of its query's package. A first-line header such as
`-- uses: exact_facts` declares dependencies, which are prepended as common table expressions.
`-- uses: current_claims AS raw_claims` aliases a dependency so that it shadows an input table in
all subsequent statements.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_HEADER_PATTERN = re.compile(r"\A-- uses: (.+)\n")


def has_plain_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _SQL_FILES


def build_plain_sql(name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables."""
    *ctes, (_, statement) = _resolve_dependencies(name, {}).items()
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes)
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(reference: str, resolved: dict[str, str]) -> dict[str, str]:
    """Recursively add a statement's dependencies to `resolved`, then the statement itself."""
    name, _, alias = reference.partition(" AS ")
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    header_match = _USES_HEADER_PATTERN.match(sql)
    for dependency in header_match[1].split(", ") if header_match else []:
        _resolve_dependencies(dependency, resolved)
    resolved.setdefault(alias or name, _USES_HEADER_PATTERN.sub("", sql))
    return resolved
