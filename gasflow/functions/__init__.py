"""Column expressions shared by the jobs. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from gasflow.functions.numbers import is_sentinel, parse_number, sentinel_to_null
from gasflow.functions.rounding import decimal_digits, plain_decimal, round_digits, round_fixed
from gasflow.functions.times import (
    day_of,
    floor_minutes,
    month_key,
    month_start,
    parse_timestamp,
    shift_hours,
)

__all__ = [
    "day_of",
    "decimal_digits",
    "floor_minutes",
    "is_sentinel",
    "month_key",
    "month_start",
    "parse_number",
    "parse_timestamp",
    "plain_decimal",
    "round_digits",
    "round_fixed",
    "sentinel_to_null",
    "shift_hours",
]
