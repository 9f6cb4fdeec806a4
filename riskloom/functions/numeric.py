"""Rounding and arithmetic helpers.

Reports round the way a database ``numeric`` does: a double is first cut to
15 significant digits (so ``12.499999999999998`` counts as ``12.5``), then
rounded to ``n`` decimals with halves going away from zero.  Plain ``round``
on a double would answer 12 there.  The helpers build that as one JVM-side
expression; apply them to aggregated rows, not to raw payment rows.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, n: int) -> Column:
    """Round a double to 15 significant digits, then to ``n`` decimals, halves away from zero.

    NULL, NaN and infinities give NULL.  From 1e15 up a number of 15 digits is whole already.
    The result is a double.
    """
    value = col_of(c).cast("double")
    digits = F.format_string("%.14e", value)
    whole = F.abs(value).between(1e15, sys.float_info.max)
    return F.when(whole, digits.try_cast("double")).otherwise(F.round(digits.try_cast("decimal(38,18)"), n).cast("double"))


def rnd_sql(expr: str, n: int) -> str:
    """``rnd`` as Spark SQL text, for projections written with ``selectExpr``."""
    value = f"CAST(({expr}) AS DOUBLE)"
    digits = f"format_string('%.14e', {value})"
    return (f"CASE WHEN abs({value}) BETWEEN 1e15D AND {sys.float_info.max!r}D THEN try_cast({digits} AS DOUBLE) "
            f"ELSE CAST(round(try_cast({digits} AS DECIMAL(38,18)), {n}) AS DOUBLE) END")


def round_decimal(c: Column | str, n: int) -> Column:
    """Round an exact decimal to ``n`` places, halves away from zero, as a double."""
    return F.round(col_of(c), n).cast("double")


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def pct(num: Column | str, den: Column | str, n: int = 2) -> Column:
    """Rounded percentage ``100 * num / den``; NULL when ``den`` is 0."""
    return rnd(safe_div(F.lit(100.0) * col_of(num).cast("double"), den), n)


def clamp01(c: Column | str) -> Column:
    """NULL becomes 0, then the value is limited to [0, 1].

    The NULL test comes first because ``least(NULL, 1)`` is 1 in Spark.
    """
    filled = F.coalesce(col_of(c).cast("double"), F.lit(0.0))
    return F.least(F.greatest(filled, F.lit(0.0)), F.lit(1.0))


def whole_years(days: Column | str) -> Column:
    """Whole years in a signed day offset: ``|days| div 365`` (10,949 days is 29)."""
    return F.floor(F.abs(col_of(days)) / F.lit(365)).cast("bigint")
