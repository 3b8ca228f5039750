"""Reading raw numeric tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gasflow.config import NULL_SENTINELS, STORED_SENTINEL

# A plain decimal or exponent-form number, as the analyzers print them.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_sentinel(value: Column) -> Column:
    return value.isin(*NULL_SENTINELS)


def sentinel_to_null(value: Column) -> Column:
    """A stored value, with the old missing-value sentinel -9999 read as null."""
    return F.when(value != STORED_SENTINEL, value)


def number_or_null(token: Column) -> Column:
    """A token in decimal or exponent form as a double, else null."""
    return F.when(token.rlike(NUMBER_PATTERN), token.try_cast("double"))


def valid_number(value: Column) -> Column:
    """A parsed number, null when NaN, infinite (overflow) or a sentinel."""
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite & ~is_sentinel(value), value)


def parse_number(token: Column) -> Column:
    """A raw token as a double; null for markers (NAN, null, NULL), any
    non-number, the sentinels -9999 and -99999 (in any spelling) and values
    that overflow. Never NaN or infinite."""
    return valid_number(number_or_null(token))
