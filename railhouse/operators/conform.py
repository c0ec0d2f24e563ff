"""Validate a DataFrame's columns and conform them to a schema.

Column names are compared case-sensitively, although Spark itself is case-insensitive.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railhouse.errors import SchemaMismatch


def require_exact_columns(columns: Collection[str], expected: Collection[str]) -> None:
    """Raise ``SchemaMismatch`` unless the two sets of names are equal."""
    missing = set(expected) - set(columns)
    extra = set(columns) - set(expected)
    if missing or extra:
        raise SchemaMismatch(sorted(missing), sorted(extra))


def conformed_columns(
    columns: Collection[str], schema: StructType, strict: bool = False
) -> list[Column]:
    """Return expressions that conform ``columns`` to the names, order and types of ``schema``.

    Missing columns become null, or raise ``SchemaMismatch`` if ``strict``. Values that cannot be
    cast become null.
    """
    missing = sorted(set(schema.names) - set(columns))
    if strict and missing:
        raise SchemaMismatch(missing, [])
    return [
        (F.lit(None) if field.name in missing else F.col(field.name))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]


def conform(df: DataFrame, schema: StructType, strict: bool = False) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema``; see ``conformed_columns``."""
    return df.select(*conformed_columns(df.columns, schema, strict))
