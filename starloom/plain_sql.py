"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

The statements live in ``sql`` directories next to the jobs. They implement the rules independently,
and the tests compare their results with Spark's. A statement can read the input tables and, by file
name, any other statement. An ``@name`` include inlines that statement's SQL, so its logic applies
to any inputs that the enclosing WITH clause overrides.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INCLUDE_PATTERN = re.compile(r"@(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_standalone_sql(name: str) -> str:
    """Build a query over the input tables, with the statement and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _expand_includes(cte_name)
        for table in _TABLE_REF_PATTERN.findall(sql):
            if table in statements() and table not in ctes:
                add_cte(table)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _expand_includes(name: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: "\n" + _expand_includes(match[1]), statements()[name]
    )
