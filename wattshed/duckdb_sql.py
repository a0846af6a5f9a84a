"""DuckDB reference SQL for the queries, used to cross-check the Spark results.

Each package stores its statements in its ``sql`` directory, one file per result. Within a file,
``$name`` expands to the statement in ``name.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$([a-z_]+)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether any package defines a SQL statement called ``name``."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the statement ``name`` with its includes expanded. It expects views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_statement(match.group(1))})", sql)
