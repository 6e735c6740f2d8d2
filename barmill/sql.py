"""Reference implementations of the queries in DuckDB SQL.

Each package stores them in its ``sql`` directory, one file per query. They are written for clarity,
share no code with the Spark jobs, and provide the expected results when testing those jobs.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def duckdb_sql(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding ``{{other}}`` includes."""
    paths = list(_ROOT.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"expected one SQL file named {name!r}, found {len(paths)}")
    return _INCLUDE.sub(
        lambda match: duckdb_sql(match[1]), paths[0].read_text(encoding="utf-8")
    )
