"""Parsing of entire CSV files stored in a string column.

Spark's CSV reader applies one header to all files and does not distinguish missing fields from
empty values. Each uploaded file has its own header and is rejected if a record has too few fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# RFC 4180: a quote is special only at the start of a field, and is escaped by doubling inside it.
# Possessive quantifiers avoid backtracking and stack growth on long fields.
_QUOTED = r'(?:[^"]|"")*+'
_FIELD = rf'(?:"{_QUOTED}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_QUOTED_AND_REST = rf'(?s)\A"({_QUOTED})"?(.*)\z'


def csv_records(text: Column) -> Column:
    """Parse CSV records into arrays of unquoted fields. Keep the header and skip empty lines."""
    return transform(regexp_extract_all(text, lit(_RECORD), 0), _fields)


def _fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_AND_REST, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_AND_REST, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
