"""Null-safe predicates for the feed's nullable flags and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def is_missing(text: Column | str) -> Column:
    """Return whether the string is null or empty."""
    return F.coalesce(text, F.lit("")) == ""


def matching_rule_names(rules: dict[str, Column]) -> Column:
    """Return an array of the names of all matching rules, in the given order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in rules.items()))
    )


def first_matching_rule_name(
    rules: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule, or ``otherwise`` if none match."""
    return F.coalesce(
        *(F.when(cond, name) for name, cond in rules.items()), F.lit(otherwise)
    )
