"""Independent DuckDB SQL reference queries for validating entry point results."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_expected_sql(
    entry_point: Callable, query_name: str | None = None
) -> str | None:
    """Load the reference SQL for an entry point run with default arguments, or return None if there is none.

    The query is stored next to the entry point's module as ``sql/<entry point>.sql`` and references tables by name.
    Estimates and predictions have no exact SQL equivalent; ``query_name`` selects the query to evaluate them against.
    """
    path = (
        Path(inspect.getfile(entry_point)).with_name("sql")
        / f"{query_name or entry_point.__name__}.sql"
    )
    return path.read_text(encoding="utf-8") if path.exists() else None
