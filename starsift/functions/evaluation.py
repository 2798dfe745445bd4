"""Helpers for evaluating expensive expressions, such as JSON parsing, only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters can reference without recomputing it.

    Predicate pushdown inlines a projected expression into the filter. Exploding a single-element
    array prevents this, because Spark cannot push a filter below the generator of its column.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))
