"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in each package's ``sql`` folder. They favour clarity over performance, and
the tests compare the Spark jobs against them. A ``-- uses: a, b as c`` directive includes other
statements as CTEs, under their own names or aliased to replace an input table.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_statement(name: str) -> bool:
    """Return whether a query has reference SQL. Sketches and trained models cannot have any."""
    return name in _load_statements()


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(statement_name: str, alias: str | None = None) -> None:
        alias = alias or statement_name
        sql = _load_statements()[statement_name]
        if alias not in ctes:
            for directive in _USES_PATTERN.findall(sql):
                for dependency in directive.split(", "):
                    add_cte(*dependency.split(" as "))
            ctes[alias] = f"{alias} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
