"""Strict parsing of JSON responses from external models.

``from_json`` accepts single quotes and trailing garbage, returns partial results for truncated responses,
and coerces numbers to strings. Here a response parses to null unless it is one complete JSON object or
array, and a field of the wrong type becomes null without affecting other fields.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

# JSON value types accepted for each Spark type, as reported by schema_of_variant.
COMPATIBLE_JSON_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "int": ["BIGINT"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
}


def with_parsed_json(
    df: DataFrame, input_col: str = "body", output_col: str = "json"
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``, which is null unless the input is exactly one JSON object or array."""
    # JSON allows duplicate keys. Spark accepts them only with this setting, and keeps the last value.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so detect trailing content with a random sentinel the input can't forge.
    sentinel = uuid.uuid4().hex
    wrapped = try_parse_json(concat(lit("["), col(input_col), lit(f',"{sentinel}"]')))
    unwrapped = transform(
        array(wrapped),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )
    return df.withColumn(
        output_col, when(col(input_col).rlike(r"^\s*[\[{]"), unwrapped[0])
    )


def cast_to_schema(variant: Column, schema: str | DataType) -> Column:
    """Cast a parsed JSON variant to ``schema``. Missing fields and type mismatches become null."""
    target_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    if isinstance(target_type, StructType):
        field_values = (
            cast_to_schema(
                try_variant_get(variant, f"$['{field.name}']", "variant"),
                field.dataType,
            )
            for field in target_type.fields
        )
        return struct(
            *(
                value.alias(name)
                for value, name in zip(field_values, target_type.names, strict=True)
            )
        )
    if isinstance(target_type, ArrayType):
        elements = try_variant_get(variant, "$", "array<variant>")
        return transform(
            elements, lambda element: cast_to_schema(element, target_type.elementType)
        )
    if isinstance(target_type, VariantType):
        return when(~is_variant_null(variant), variant)
    json_type = substring_index(schema_of_variant(variant), "(", 1)
    type_name = target_type.simpleString()
    return when(
        json_type.isin(COMPATIBLE_JSON_TYPES[type_name]),
        try_variant_get(variant, "$", type_name),
    )
