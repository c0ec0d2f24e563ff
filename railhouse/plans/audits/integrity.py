"""Uniqueness and referential integrity checks for the star schema.

Parquet does not enforce key constraints, so they are validated after loading.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.errors import StarIntegrityError
from railhouse.plans.star.dimensions import DIMENSIONS
from railhouse.sources.feed import Feed
from railhouse.sources.warehouse import Warehouse

INTEGRITY_CHECKS = ["repeated_ids", "repeated_keys", "orphan_facts"]

NATURAL_KEYS = {dimension.name: dimension.keys for dimension in DIMENSIONS} | {
    "date": ("date",)
}


def star_integrity(warehouse: Warehouse) -> DataFrame:
    """Run ``count_key_violations`` on the warehouse's star schema."""
    dimensions = {dim.name: dim.table(warehouse).read() for dim in DIMENSIONS}
    dimensions["date"] = warehouse.dim_date.read()
    return count_key_violations(warehouse.fact_trains.read(), dimensions)


def count_key_violations(
    fact: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Count key violations for each dimension with members or facts, scanning ``fact`` once.

    ``repeated_ids`` and ``repeated_keys`` count members with a duplicate surrogate or natural key,
    excluding the first occurrence. ``orphan_facts`` counts fact rows with no matching member.
    ``unused_ids`` counts IDs that no fact references, which is not a violation.
    """
    foreign_keys = [F.col(f"{name}_id").alias(name) for name in dimensions]
    fact_refs = fact.select(*foreign_keys).unpivot([], None, "dimension", "id")
    members = (
        _member_count_rows(name, dim_df, NATURAL_KEYS[name])
        for name, dim_df in dimensions.items()
    )
    counts_by_id = (
        reduce(DataFrame.union, members)
        .unionByName(fact_refs.withColumn("facts", F.lit(1)), allowMissingColumns=True)
        .fillna(0, ["members", "keys", "facts"])
        .groupBy("dimension", "id")
        .agg(*(F.sum(name).alias(name) for name in ("members", "keys", "facts")))
    )
    has_member = F.col("id").isNotNull() & (F.col("members") > 0)
    return counts_by_id.groupBy("dimension").agg(
        F.sum("members").alias("members"),
        F.sum("facts").alias("facts"),
        F.count_if(has_member & (F.col("facts") == 0)).alias("unused_ids"),
        (F.sum("members") - F.count_if(has_member)).alias("repeated_ids"),
        (F.sum("members") - F.sum("keys")).alias("repeated_keys"),
        F.sum(F.when(has_member, 0).otherwise(F.col("facts"))).alias("orphan_facts"),
    )


def _member_count_rows(name: str, dim_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one count row per dimension member and one per distinct natural key."""
    member_rows = dim_df.select(F.lit(name), f"{name}_id", F.lit(1), F.lit(0))
    min_ids = dim_df.groupBy(*keys).agg(F.min(f"{name}_id").alias("id"))
    key_rows = min_ids.select(F.lit(name), "id", F.lit(0), F.lit(1))
    return member_rows.union(key_rows).toDF("dimension", "id", "members", "keys")


def require_star_integrity(warehouse: Warehouse) -> None:
    """Raise ``StarIntegrityError`` if a table is missing or any of ``INTEGRITY_CHECKS`` fails."""
    if missing := [table.name for table in warehouse.star() if not table.exists()]:
        raise StarIntegrityError(f"{warehouse.root} has no {', '.join(missing)}")
    violations = [
        f"{row.dimension}: {row[check]} {check}"
        for row in star_integrity(warehouse).collect()
        for check in INTEGRITY_CHECKS
        if row[check]
    ]
    if violations:
        raise StarIntegrityError("; ".join(sorted(violations)))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each foreign key in previously loaded facts matches exactly one dimension row."""
    feed = Feed(spark, data_dir)
    return count_key_violations(feed.stored_fact(), feed.stored_dimensions())
