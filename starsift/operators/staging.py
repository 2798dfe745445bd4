"""Validation of rows before they are loaded into staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    get,
    lit,
    map_keys,
    raise_error,
    when,
)

from starsift.functions.dates import parse_iso_8601
from starsift.functions.evaluation import with_column_once
from starsift.functions.json_values import is_json_null, json_scalar, parse_json
from starsift.operators.joins import salted_lookup
from starsift.schemas import (
    REQUIRED_REVIEW_COLUMNS,
    STAGING,
    STRING,
    TIMESTAMP,
    UNLABELLED_REVIEWS,
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines against the review schema, recording each line's first error in ``fault``.

    ``json_text`` is retained only for invalid lines.
    """
    fields = col("fields")
    parsed_json = parse_json(col("json_text"), "map<string, variant>")

    def parse_field(field):
        if field.dataType == TIMESTAMP:
            return parse_iso_8601(
                json_scalar(fields[field.name], STRING), require_time=True
            )
        return json_scalar(fields[field.name], field.dataType)

    unknown_field = get(
        array_except(map_keys(fields), lit(UNLABELLED_REVIEWS.names)), 0
    )
    error = when(fields.isNull(), "not one JSON object")
    error = error.when(
        unknown_field.isNotNull(), concat(lit("unknown field "), unknown_field)
    )
    for name in UNLABELLED_REVIEWS.names:
        error = error.when(
            col(name).isNull() & ~is_json_null(fields[name]), f"invalid {name}"
        )
        if name in REQUIRED_REVIEW_COLUMNS:
            error = error.when(col(name).isNull(), f"missing {name}")

    return (
        with_column_once(lines, "fields", parsed_json)
        .withColumns({field.name: parse_field(field) for field in UNLABELLED_REVIEWS})
        .withColumn("fault", error)
        .withColumn("json_text", when(col("fault").isNotNull(), col("json_text")))
        .drop("fields")
    )


def get_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation and cause their loads to be rejected."""
    invalid_lines = validated_lines.filter(col("fault").isNotNull())
    return invalid_lines.select("load_id", "line_id", "fault", "json_text")


def get_accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the parsed lines of every load that has no invalid lines."""
    rejected_loads = get_invalid_lines(validated_lines).select("load_id").distinct()
    accepted_lines = salted_lookup(
        validated_lines, rejected_loads, ["load_id"], "left_anti"
    )
    return accepted_lines.select(STAGING.names)


def enforce_not_null(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Add a check that fails the job if a required column contains a null.

    The check is evaluated lazily during the subsequent write, so it needs no extra scan, and a
    failed write commits nothing.
    """
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} is required"))
            for name in required_cols
        }
    )
