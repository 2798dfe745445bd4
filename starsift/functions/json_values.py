"""Strict JSON parsing using Spark's variant type.

``from_json`` is too permissive for validation: it coerces numbers to strings, wraps a single
object in an array and ignores trailing text. A variant preserves the original JSON types.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    sha2,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from starsift.functions.evaluation import let


def parse_json(text: Column, schema: str = "variant") -> Column:
    """Parse exactly one JSON value, or return null. Fields that don't match the schema are null.

    The parser stops after the first value, so the text is wrapped in an array with a trailing
    sentinel. The sentinel is the second element only if nothing follows the value. Using the
    text's own SHA-256 as the sentinel prevents the input from spoofing it.
    """

    def parse_with_sentinel(sentinel: Column) -> Column:
        parsed_array = try_parse_json(
            concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
        )
        return let(
            parsed_array,
            lambda array: when(
                try_variant_get(array, "$[1]", "string") == sentinel,
                try_variant_get(array, "$[0]", schema),
            ),
        )

    return let(sha2(text, 256), parse_with_sentinel)


def json_scalar(value: Column, data_type: DataType) -> Column:
    """Extract a string, integer or boolean from a variant, returning null on a type mismatch.

    ``5.0``, ``"5"`` and ``true`` are not integers, and ``5`` is not a string.
    """
    type_matches = schema_of_variant(value) == data_type.simpleString().upper()
    return when(type_matches, value.try_cast(data_type))


def is_json_null(value: Column) -> Column:
    """Check whether a field is missing or is JSON ``null``."""
    return value.isNull() | is_variant_null(value)
