"""Building blocks for the reference SQL kept beside the operators.

The SQL is written for DuckDB over the raw tables registered as views under
their own names; the test-suite runs it to state independently what an
operator must return.  ``R`` is the report rounding in that dialect.
"""

from __future__ import annotations


def R(expr: str, n: int) -> str:
    """15 significant digits, then ``n`` decimals with halves away from zero, as DOUBLE."""
    return f"round(try_cast(printf('%.14e', CAST(({expr}) AS DOUBLE)) AS DECIMAL(38,18)), {n})::DOUBLE"


def PCT(num: str, den: str, n: int = 2) -> str:
    """Rounded percentage, NULL for a zero denominator."""
    return R(f"100.0 * ({num}) / NULLIF(({den}), 0)", n)
