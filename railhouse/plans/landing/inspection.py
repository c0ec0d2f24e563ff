"""Validate and profile saved responses before landing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, VariantType

from railhouse.functions.flags import first_matching_rule_name
from railhouse.functions.json_bodies import is_blank, parse_objects
from railhouse.plans.landing.responses import parse_documents
from railhouse.schemas import STRING
from railhouse.session import temporarily_enable
from railhouse.sources.feed import Feed
from railhouse.sources.scratch import pin
from railhouse.sources.warehouse import Warehouse

_ANY_OBJECT = MapType(STRING, VariantType())


def validate_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Classify every response, and store the blank and malformed ones in a quarantine table.

    For a valid response with a duplicate body, ``repeat_of`` holds the ID of the first occurrence.
    Bodies are parsed once and compared by SHA-256 hash, so they are never shuffled.
    """
    trains = F.filter("documents", lambda document: document["trainNumber"].isNotNull())
    timetable_lengths = F.transform(
        trains, lambda train: F.array_size(train["timeTableRows"])
    )
    status = first_matching_rule_name(
        {
            "blank": is_blank(F.col("body")),
            "malformed": F.col("lengths").isNull(),
            "no_trains": F.array_size("lengths") == 0,
        },
        otherwise="ok",
    )
    zero = F.lit(0).cast("long")
    is_invalid = F.col("status").isin("blank", "malformed")
    total_rows = F.aggregate(
        F.array_compact("lengths"), zero, lambda acc, length: acc + length
    )
    classified = pin(
        parse_documents(responses)
        .withColumn("lengths", timetable_lengths)
        .withColumn("status", status)
        .select(
            "response_id",
            "request_date",
            "status",
            F.coalesce(F.array_size("lengths"), zero).alias("documents"),
            F.coalesce(total_rows, zero).alias("timetable_rows"),
            F.when(F.col("status") == "ok", F.sha2("body", 256)).alias("digest"),
            F.when(is_invalid, F.col("body")).alias("body"),
        )
    ).frame
    quarantined = classified.filter(is_invalid).select(
        "response_id", "request_date", "status", "body"
    )
    warehouse.publish("response_quarantine", quarantined)

    duplicates = (
        classified.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("response_id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return classified.join(pin(duplicates).frame, "digest", "left").select(
        "response_id",
        "request_date",
        "status",
        "documents",
        "timetable_rows",
        F.nullif("first_id", "response_id").alias("repeat_of"),
    )


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each response's status and its document and row counts, and flag duplicates."""
    return validate_responses(
        Feed(spark, data_dir).responses(), Warehouse.temporary(spark)
    )


def field_census(responses: DataFrame) -> DataFrame:
    """Profile the fields in documents and timetable rows, including those not in the schema."""
    # JSON can have duplicate keys at any depth; by default Spark would reject the whole body.
    with temporarily_enable(
        responses.sparkSession, "spark.sql.variant.allowDuplicateKeys"
    ):
        return _profile_fields(responses)


def _profile_fields(responses: DataFrame) -> DataFrame:
    response_cols = ["response_id", "request_date"]
    timetable_variant = F.try_element_at("document", F.lit("timeTableRows"))
    timetable_rows = F.try_variant_get(
        timetable_variant, "$", ArrayType(_ANY_OBJECT).simpleString()
    )
    levels = F.array(
        F.struct(
            F.lit("document").alias("level"), F.array("document").alias("objects")
        ),
        F.struct(F.lit("row").alias("level"), timetable_rows.alias("objects")),
    )
    objects = (
        responses.withColumn(
            "document", F.explode(parse_objects(F.col("body"), _ANY_OBJECT))
        )
        .select(*response_cols, F.inline(levels))
        .select(*response_cols, "level", F.explode("objects").alias("object"))
        .filter(F.col("object").isNotNull())
    )
    # Append a null sentinel field name to every object; its count is the total number of objects.
    field_names = F.array_append(
        F.array_distinct(F.map_keys("object")), F.lit(None).cast("string")
    )
    null_fields = F.map_keys(
        F.map_filter("object", lambda _, value: F.is_variant_null(value))
    )
    field_counts = pin(
        objects.withColumn("nulls", null_fields)
        .select(*response_cols, "level", "nulls", F.explode(field_names).alias("field"))
        .groupBy("level", "field")
        .agg(
            F.count("*").alias("objects"),
            F.count_if(F.array_contains("nulls", F.col("field"))).alias("null_values"),
            F.count_distinct("response_id").alias("responses"),
            F.min("request_date").alias("first_date"),
        )
    ).frame
    totals = field_counts.filter(F.col("field").isNull()).select(
        "level", F.col("objects").alias("all")
    )
    return (
        field_counts.filter(F.col("field").isNotNull())
        .join(totals, "level")
        .withColumn("share", F.col("objects") / F.col("all"))
        .drop("all")
    )


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON field's frequency and first-seen date to detect schema drift."""
    return field_census(Feed(spark, data_dir).responses())
