"""Strict parsing of response bodies: one JSON object, or one array of objects.

``from_json`` alone is too permissive to validate a body. It ignores trailing text after the first
value, returns partial results for malformed arrays, and coerces any value in a string field to a
string. The expressions here reject all three cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from railhouse.schemas import LONG, STRING, struct

_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def is_blank(body: Column) -> Column:
    """Return whether the body is null, empty or only whitespace."""
    return body.isNull() | body.rlike(r"(?U)\A\s*+\z")


def parse_objects(body: Column, element_type: DataType) -> Column:
    """Parse the body into an array of ``element_type``; return null if any part is invalid."""
    objects = _parse_strict(body, element_type)
    string_fields = sorted(_string_field_names(element_type))
    if not string_fields:
        return objects
    # Only reparse to confirm a type mismatch if a string field's name precedes a value that is
    # neither a string nor null, or if Unicode escapes could be hiding such a name.
    has_non_string_value = body.rlike(
        rf'"(?=\w++"\s*+:\s*+[^"n])(?:{"|".join(string_fields)})"'
    )
    has_escapes = body.contains("\\u00") & body.rlike(r"\\u00[4-7]")
    has_type_mismatch = _as_json(objects) != _as_json(
        _parse_strict(body, _strings_to_variants(element_type))
    )
    return F.when(
        (has_non_string_value | has_escapes) & has_type_mismatch, None
    ).otherwise(objects)


def _parse_strict(body: Column, element_type: DataType) -> Column:
    # Wrap the body in an envelope whose last field is the body's checksum. The parser reaches
    # that field only if the body is complete JSON, and marks the envelope corrupt on any error.
    is_single_object = body.rlike(r"\A\s*+\{")
    checksum = F.xxhash64(body)
    envelope = F.concat(
        F.when(is_single_object, '{"values":[[').otherwise('{"values":['),
        body,
        F.when(is_single_object, ']],"seal":').otherwise('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    schema = struct(
        values=ArrayType(ArrayType(element_type)), seal=LONG, corrupt=STRING
    )

    def unwrap(parsed: Column) -> Column:
        objects = F.get(parsed["values"], 0)
        is_valid = (
            parsed["corrupt"].isNull()
            & (parsed["seal"] == checksum)
            & (F.array_size(parsed["values"]) == 1)
            & (~is_single_object | (F.array_size(objects) == 1))
            & F.forall(objects, lambda item: item.isNotNull())
        )
        return F.when(is_valid, objects)

    # Bind the parsed envelope to a lambda variable so it is evaluated only once.
    return F.transform(F.array(F.from_json(envelope, schema, _OPTIONS)), unwrap)[0]


def _string_field_names(data_type: DataType) -> set[str]:
    if isinstance(data_type, ArrayType):
        return _string_field_names(data_type.elementType)
    if isinstance(data_type, StructType):
        top_level_names = {
            field.name for field in data_type if field.dataType == STRING
        }
        return top_level_names.union(
            *(_string_field_names(field.dataType) for field in data_type)
        )
    return set()


def _strings_to_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, which preserve the original JSON type."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    if isinstance(data_type, StructType):
        return struct(
            **{field.name: _strings_to_variants(field.dataType) for field in data_type}
        )
    return VariantType() if data_type == STRING else data_type


def _as_json(objects: Column) -> Column:
    return F.to_json(objects, {"ignoreNullFields": "false"})
