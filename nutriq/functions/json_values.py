"""Strict, type-aware JSON parsing.

Spark's JSON functions are lenient: they stop reading at the end of the first value, and they coerce between
strings and numbers. The tables distinguish `"5"` from `5` and treat trailing text as corruption, so these
helpers check both.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    left,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)

from nutriq.functions.reuse import let


def parse(text: Column | str, schema: str, infinities: bool = False) -> Column:
    """Parse standard JSON with a schema. Field names are case-sensitive, and a field of the wrong type becomes null.

    The exception is `string`, which accepts any value as text; use `variant` and `as_string` for strict typing.
    With `infinities`, doubles also accept "Infinity", "-Infinity" and "NaN".
    """
    return from_json(
        text,
        schema,
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(infinities).lower(),
        },
    )


def parse_strict_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON object into a struct. Return null if it is malformed or any field has the wrong type."""
    # The closing sentinel lands at index 2 only if the text between the sentinels is exactly one value.
    sentinel = concat(lit('{"checksum":'), xxhash64(text).cast("string"), lit("}"))
    wrapped = concat(
        lit('{"list":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )

    def extract_payload(parsed: Column) -> Column:
        sentinel_matches = [
            get(parsed["list"], index)["checksum"] == xxhash64(text) for index in (0, 2)
        ]
        return when(
            parsed["_corrupt_record"].isNull()
            & sentinel_matches[0]
            & sentinel_matches[1],
            parsed["list"][1].dropFields("checksum"),
        )

    return let(
        parse(
            wrapped,
            f"list array<struct<checksum bigint, {fields_ddl}>>, _corrupt_record string",
        ),
        extract_payload,
    )


def _is_single_value(text: Column) -> Column:
    # The checksum lands at index 1 of `[text, checksum]` only if the text is exactly one JSON value.
    checksum = xxhash64(text).cast("string")
    elements = parse(
        concat(lit("["), text, lit(","), checksum, lit("]")), "array<string>"
    )
    return get(elements, 1).eqNullSafe(checksum)


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON object. False for null."""
    return _is_single_value(text) & text.rlike(r"^\s*\{")


def is_object_or_array(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON object or array. False for null."""
    return _is_single_value(text) & text.rlike(r"^\s*[\[{]")


def get_top_level_field(text: Column, name: str) -> Column:
    """Extract a top-level field of a JSON object as a variant, without materializing the other fields."""
    return parse(text, f"{name} variant")[name]


def get_field(value: Column, path: str) -> Column:
    """Return the variant at a case-sensitive path such as `$.data.rows`, or null if it is missing."""
    return try_variant_get(value, path, "variant")


def as_string(value: Column) -> Column:
    """Return the variant as a string if it is a JSON string, otherwise null."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def as_number(value: Column) -> Column:
    """Return the variant as a double if it is a JSON number, otherwise null."""
    is_numeric = left(schema_of_variant(value), lit(7)).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return when(is_numeric, try_variant_get(value, "$", "double"))


def as_list(value: Column) -> Column:
    """Return the variant's elements if it is a JSON array, otherwise null."""
    return try_variant_get(value, "$", "array<variant>")
