"""Ordering and shortening of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_report(df: DataFrame, by: str, descending: bool = False, tie_break: str | None = None) -> DataFrame:
    """Order a report on one column; descending puts NULLs first, ascending puts them last."""
    key = F.col(by).desc_nulls_first() if descending else F.col(by).asc_nulls_last()
    return df.orderBy(key, *([F.col(tie_break).asc()] if tie_break else []))


def limit_rows(df: DataFrame, n: int, key: str) -> DataFrame:
    """The first ``n`` rows in ``key`` order; ordering first makes the choice repeatable.

    Sort plus limit plans as a bounded top-k per task, not a full sort.
    """
    return sort_report(df, key).limit(n)
