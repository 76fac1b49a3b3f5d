"""CPU figures derived from a sample and its predecessor.

`literal` divides before it subtracts, in 32-bit float steps:
    figure = 100 * (new - old / dt), with q = FLOAT(old / FLOAT(dt)), d = FLOAT(new - q),
    figure = FLOAT(100 * d).
A zero `dt` follows IEEE rules instead of raising: -Infinity for old > 0, +Infinity for old < 0,
NaN for old 0 or NaN. `rate` is the usage difference over the time difference, in double
precision, null when dt = 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def literal_figure(new: Column, old: Column, dt: Column) -> Column:
    dt_f = dt.cast("float")
    quotient = F.when(dt == 0, old * F.lit(float("inf")).cast("float")).otherwise((old / dt_f).cast("float")).cast("float")
    diff = (new - quotient).cast("float")
    return (F.lit(100).cast("float") * diff).cast("float")


def rate_figure(new: Column, old: Column, dt: Column) -> Column:
    return F.when(dt != 0, F.lit(100.0) * (new.cast("double") - old.cast("double")) / dt.cast("double"))


def figure_kind(figure: Column) -> Column:
    """finite, nan, pos_inf or neg_inf; null for a null figure."""
    return (
        F.when(figure.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(figure), "nan")
        .when(figure == F.lit(float("inf")), "pos_inf")
        .when(figure == F.lit(float("-inf")), "neg_inf")
        .otherwise("finite")
    )
