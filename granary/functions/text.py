"""Lenient readers for numbers and ISO 8601 times held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent. NaN and
# infinities are deliberately not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO 8601 calendar date, optionally followed by a time of day and a zone.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def decimal_or_null(text: Column) -> Column:
    """Trimmed text read as a finite double; null when it is not a decimal."""
    trimmed = strip_space(text)
    value = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)  # 1e999 reads as infinity


def is_decimal(text: Column) -> Column:
    return decimal_or_null(text).isNotNull()


def strict_json(text: Column) -> Column:
    """The text as a variant if all of it is one JSON value, else null.

    Spark's parser ignores whatever follows a complete value. So the text is parsed as
    the first element of an array whose second one is the text's own hash, which is only
    reached if nothing else comes in between.
    """
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "bigint") == mark, F.try_variant_get(listed, "$[0]", "variant"))


def iso_instant(text: Column) -> Column:
    """ISO 8601 date or date-time text as a UTC timestamp, else null.

    ``Z`` and numeric offsets are honoured; text without a zone is UTC (the
    session zone). Partial forms such as ``2024-02`` and impossible dates such
    as month 13 give null.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))
