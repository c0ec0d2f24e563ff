"""Reference SQL, in the DuckDB dialect, that independently specifies the queries' results."""

import inspect
from collections.abc import Callable
from pathlib import Path

_VOCABULARY_PATH = Path(__file__).with_name("vocabulary.sql")


def get_spec_path(query: Callable) -> Path:
    """Return the path of a query's SQL spec. The file may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def with_vocabulary(statement: str) -> str:
    """Prepend the shared CTEs (typed rows, events, legs and so on) to a SQL statement."""
    return (
        f"{_VOCABULARY_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
    )


def load_spec_sql(query: Callable) -> str:
    """Load a query's SQL spec, runnable wherever the feed's tables are registered as views."""
    return with_vocabulary(get_spec_path(query).read_text(encoding="utf-8"))
