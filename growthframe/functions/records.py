"""Raw CSV validation. Spark's reader silently repairs malformed quoting, so it cannot be used for validation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthframe.defaults import NULL_TOKENS

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_COUNT = r"\A-?[0-9]{1,15}(?:\.0)?\z"


def strip_byte_order_mark(line: Column) -> Column:
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def is_record(line: Column) -> Column:
    """Return whether a line's quoting conforms to RFC 4180."""
    return ~line.contains('"') | line.rlike(_RECORD)


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. A quote that does not open a valid field is treated as a literal."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf",({_QUOTED}(?=,|\z)|[^,]*+)")
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def null_if_token(value: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return F.when(~value.isin(*tokens), value)


def parse_count(value: Column) -> Column:
    """Parse an integer of up to 15 digits with an optional ``.0`` suffix. Return null for any other value."""
    return F.when(
        value.rlike(_COUNT), F.substring_index(value, ".", 1).try_cast("bigint")
    )


def is_count_or_null(value: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return value.rlike(_COUNT) | value.isin(*tokens)
