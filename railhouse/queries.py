"""Discover queries: public functions whose first two parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from railhouse import plans, streaming


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in alphabetical order."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: function for name, function in functions if _is_query(function)
            }
    return dict(sorted(queries.items()))


def describe_queries() -> str:
    """Format each query's name and docstring summary as help text."""
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in find_queries().items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())


def _is_query(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not function.__name__.startswith(
        "_"
    )
