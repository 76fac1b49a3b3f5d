"""Validation of integer text records.

A value is accepted when its whole text is an optional sign followed by ASCII digits and the
number fits in 32 bits; leading zeros are fine (`007` is 7, `+17` is 17). White space, decimal
points, exponents, hex and non-ASCII digits are rejected. Spark's cast alone would trim white
space, so the text is checked against an anchored pattern first (`\\z`, not `$`, so a trailing
newline is not let through).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"\A[+-]?[0-9]+\z"


def int_value(value: Column) -> Column:
    """The accepted 32-bit value, or null."""
    return F.when(value.rlike(INT_TEXT), value.try_cast("int"))


def int_reason(value: Column) -> Column:
    """Why a value is rejected (null when accepted): null_value, out_of_range or not_an_integer."""
    shaped = value.rlike(INT_TEXT)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(shaped & value.try_cast("int").isNull(), F.lit("out_of_range"))
        .when(~shaped, F.lit("not_an_integer"))
    )


def wrap32(total: Column) -> Column:
    """Wrap a 64-bit sum into the signed 32-bit range, as a 32-bit accumulator would."""
    return (F.pmod(total + F.lit(2147483648), F.lit(4294967296)) - F.lit(2147483648)).cast("int")
