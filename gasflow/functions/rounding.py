"""Rounding and decimal text of product values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_digits(value: Column, digits: Column | int) -> Column:
    """``value`` rounded to ``digits`` places, half to even on the scaled
    double (the rounding the product files use); null digits leave it as is."""
    scale = F.pow(F.lit(10.0), digits if isinstance(digits, Column) else F.lit(digits))
    rounded = F.rint(value * scale) / scale
    if isinstance(digits, Column):
        return F.when(digits.isNull(), value).otherwise(rounded)
    return rounded


def round_fixed(value: Column) -> Column:
    """Rounded to the four places of the published products."""
    return round_digits(value, 4)


_JAVA_DOUBLE = r"^-?[0-9]+\.([0-9]*?)0*(E(-?[0-9]+))?$"


def decimal_digits(value: Column) -> Column:
    """Number of decimals of the shortest plain decimal that reads back to the
    double, at least 1 (400.0 has 1, 0.0005 has 4). Counted from Spark's
    shortest text form, converting exponent form to plain."""
    text = value.cast("string")
    fraction = F.length(F.regexp_extract(text, _JAVA_DOUBLE, 1))
    exponent = F.coalesce(F.regexp_extract(text, _JAVA_DOUBLE, 3).try_cast("int"), F.lit(0))
    return F.when(value.isNotNull(), F.greatest(F.lit(1), fraction - exponent)).cast("int")


def plain_decimal(value: Column, digits: int = 4) -> Column:
    """Text of a value already rounded to ``digits`` places: plain notation,
    no trailing zeros, at least one digit after the point (400.0, 0.0005)."""
    fixed = value.try_cast(f"decimal(38,{digits})").cast("string")
    trimmed = F.regexp_replace(fixed, "0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")
