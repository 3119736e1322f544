"""Reference SQL queries for validating job results against a second engine.

Each job's query is stored as ``NAME.sql`` next to its module. Queries use the DuckDB dialect and
read views named after the input tables. Two comment directives are supported:

    -- include: plans/staged_rows.sql    inlines a SQL fragment shared by several queries
    -- open: patient_key                 lists result columns omitted because any valid value is accepted
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^ *-- include: (\S+)$", re.MULTILINE)
_OPEN_COLUMNS_PATTERN = re.compile(r"^-- open: (.+)$", re.MULTILINE)


@dataclass(frozen=True)
class Statement:
    text: str
    open_columns: tuple[str, ...]


def get_reference_query(job: Callable[..., object]) -> Statement | None:
    """Return the reference query for ``job``, or None if it has none (its result can't be expressed in SQL)."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    sql = read_sql(path)
    open_columns_match = _OPEN_COLUMNS_PATTERN.search(sql)
    return Statement(
        sql, tuple(open_columns_match[1].split(", ")) if open_columns_match else ()
    )


def read_sql(path: Path | str) -> str:
    """Read a SQL file and expand its includes. Relative paths are resolved against this package."""
    return _INCLUDE_PATTERN.sub(
        lambda match: read_sql(match[1]), (Path(__file__).parent / path).read_text()
    )
