"""Numeric column expressions: percentages and the three rounding rules.

The analyses round in three different ways and each must be reproduced
exactly, because ties (x.xx5) are common in share and growth figures:

* ``round_scaled``: scale the double by 10^d, round to the nearest integer
  with halves to even, scale back (0.125 -> 0.12, 1367.445 -> 1367.44).
* ``round_exact``: round the double's exact binary value to d places, exact
  halves to even (0.125 -> 0.12, but 1.005 -> 1.0 because 1.005 is stored
  just below the half).
* ``round_half_up_shortest``: round the shortest decimal text that reads
  back as the same double, halves away from zero (1.005 -> 1.01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_of(part: Column, total: Column) -> Column:
    """``part / total * 100`` as a double; null when ``total`` is 0 or null.

    Divides before multiplying, which decides the last bit of the result.
    """
    return F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)


def pct_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100``; null when previous is 0 or null."""
    return F.try_divide((current - previous).cast("double"),
                        previous.cast("double")) * F.lit(100.0)


def round_scaled(x: Column, digits: int) -> Column:
    """Scale by 10^digits, round half to even, scale back (stays a double)."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_exact(x: Column, digits: int) -> Column:
    """Round the exact binary value to ``digits`` places, exact halves to even.

    ``format_number`` formats through ``java.text.DecimalFormat``, which
    rounds the double's exact value with HALF_EVEN; the pattern has no
    grouping separator, so the text casts straight back to a double.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).cast("double") + F.lit(0.0)


def round_half_up_shortest(x: Column, digits: int) -> Column:
    """Spark's ``round``: half away from zero on the shortest decimal text."""
    return F.round(x, digits)


def finite_or_null(x: Column) -> Column:
    """Null for NaN and +/-infinity, the value otherwise."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def number_or_zero(x: Column) -> Column:
    """Coerce text or numbers to a whole number; null or junk becomes 0.

    Goes through double first because ``try_cast('12.7' AS BIGINT)`` is null.
    """
    as_double = x.try_cast("double")
    return F.coalesce(as_double.try_cast("bigint"), F.lit(0).cast("bigint"))
