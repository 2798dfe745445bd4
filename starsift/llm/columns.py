"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lpad,
    make_valid_utf8,
    unhex,
    xxhash64,
)


def valid_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8. Nulls become empty strings and invalid bytes U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns. A 64-bit hash would collide over billions of rows."""
    hashes = (lpad(F.hex(xxhash64(lit(seed), *cols)), 16, "0") for seed in (1, 2))
    return unhex(concat(*hashes))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test ``crc32(doc_id) % num_folds == fold``, hashing the id as a string. False if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
