"""Load the DuckDB reference queries that define each job's expected output.

Each ``<name>.sql`` file is stored next to the code it describes and contains one query over the input
tables. The queries favor clarity over scalability, and the tests compare the Spark jobs against them.

A first line of ``-- uses: a, b`` includes other files as CTEs with those names. ``a=c`` substitutes
file ``c`` for table ``a``, including in the files listed after it on that line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained query, including its dependencies."""
    return with_dependencies(_load_sql_files()[name])


def with_dependencies(query: str) -> str:
    """Prepend the CTEs required by the ``-- uses:`` directive of ``query``."""
    ctes: dict[str, str] = {}
    _collect_dependencies(query, ctes)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})\n" if ctes else query


def _collect_dependencies(query: str, ctes: dict[str, str]) -> None:
    if not query.startswith(USES_DIRECTIVE):
        return
    for dependency in (
        query.partition("\n")[0].removeprefix(USES_DIRECTIVE).replace(",", " ").split()
    ):
        table, _, override = dependency.partition("=")
        if table not in ctes:
            sql = _load_sql_files()[override or table]
            _collect_dependencies(sql, ctes)
            ctes[table] = sql
