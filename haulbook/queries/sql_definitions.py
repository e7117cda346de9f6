"""Brute-force DuckDB SQL reference implementations of the queries, used to test the Spark plans.

A file in `sql/` can depend on others through two directives:

    -- uses: first, second                        reads those queries' results as tables
    -- same as: other with loads = new_loads      runs `other` with substituted input tables
"""

import re
from importlib.resources import files

_SQL_DIR = files("haulbook.queries") / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql_for(name: str) -> str:
    """Build a self-contained SELECT over the billing tables, with its dependencies as CTEs in topological order."""
    sql_by_name: dict[str, str] = {}

    def add_definition(query_name: str) -> None:
        if query_name not in sql_by_name:
            sql, dependencies = _read_definition(query_name)
            for dependency in dependencies:
                add_definition(dependency)
            sql_by_name[query_name] = sql

    add_definition(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_definition(name: str) -> tuple[str, list[str]]:
    """Return a definition's SQL and the names of its dependencies."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if same_as_match := re.search(r"^-- same as: (\w+) with (.+)$", sql, re.MULTILINE):
        overrides = dict(
            override.split(" = ") for override in same_as_match[2].split(", ")
        )
        input_ctes = ", ".join(
            f"{table} AS (FROM {replacement})"
            for table, replacement in overrides.items()
        )
        base_sql, dependencies = _read_definition(same_as_match[1])
        return f"WITH {input_ctes} FROM (\n{base_sql})\n", [
            *sorted(set(dependencies) - set(overrides)),
            *overrides.values(),
        ]
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    return sql, uses_match[1].split(", ") if uses_match else []
