"""Expressions for parsing CSV lines whose column order depends on each file's header."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field ends at the next unquoted comma. Possessive quantifiers let fields of any length match
# without backtracking.
_FIELD = r'((?:[^,"]++|"[^"]*+")*+),'
_WHOLE_NUMBER = r"\A[+-]?\d++\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quotes are unbalanced."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        quote_count % 2 == 0, F.transform(raw_fields, _unquote)
    )


def is_missing_number(field: Column) -> Column:
    return field.isin("", "NaN")


def is_decimal_number(field: Column) -> Column:
    return field.rlike(_DECIMAL_NUMBER)


def is_whole_number(field: Column) -> Column:
    """Return true for an optionally signed integer that fits in 64 bits."""
    return field.rlike(_WHOLE_NUMBER) & field.try_cast("bigint").isNotNull()
