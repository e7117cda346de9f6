"""Brute-force DuckDB SQL reference implementations of corpus queries, used to test the Spark plans."""

from importlib.resources import files

_SQL_DIR = files("haulbook.llm") / "sql"

BENCHMARK_OVERLAP = (_SQL_DIR / "benchmark_overlap.sql").read_text(encoding="utf-8")
NEAR_DUPLICATE_GROUPS = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
