"""All tables behind the dashboard as one release.

A refresh writes every table to a new release folder and checks the profile they come from.  Only then does
a single record make the release the current one, so pages never mix two states, and a refresh that stops
half-way changes nothing.  Earlier releases stay for reports that are open.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import quality, reports, scoring, stress, trend
from riskloom.operators.profile import risk_summary
from riskloom.plans.records import Records
from riskloom.sources.tables import LendingTables

PROFILE = "risk_summary"

# Dashboard page and content of each table, from the raw tables and the profile of the same release.
DASHBOARD: dict[str, tuple[str, Callable[[LendingTables, DataFrame], DataFrame]]] = {
    "portfolio_kpis": ("Overview", lambda t, p: reports.portfolio_kpis(p)),
    "default_rate_by_income_type": ("Overview", lambda t, p: reports.default_rate_by_income_type(t.applications)),
    "risk_tier_distribution": ("Overview", lambda t, p: reports.risk_tier_distribution(p)),
    "default_rate_by_age": ("Overview", lambda t, p: reports.default_rate_by_age(t.applications)),
    "decomposition_tree": ("Risk Segmentation", lambda t, p: reports.decomposition_tree(p)),
    "risk_heatmap": ("Risk Segmentation", lambda t, p: reports.risk_heatmap(p)),
    "five_c_profile": ("5C Analysis", lambda t, p: scoring.five_c_profile(scoring.five_c_scores(p))),
    "what_if_stress": ("5C Analysis", lambda t, p: stress.what_if_stress(scoring.five_c_scores(p))),
    "payment_trend": ("Expected Loss", lambda t, p: trend.payment_trend(t.payments)),
    "expected_loss_breakdown": ("Expected Loss", lambda t, p: reports.expected_loss_breakdown(p)),
    PROFILE: ("All", lambda t, p: p),
}


def _releases(spark: SparkSession, path: str) -> Records:
    return Records(spark, f"{path.rstrip('/')}/releases")


def dashboard_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Table ``name`` of the current release below ``path``, in any session."""
    current = _releases(spark, path).newest()
    if current is None:
        raise LookupError(f"nothing has been published below {path}")
    return spark.read.parquet(f"{current['folder']}/{name}")


def published_tables(spark: SparkSession, path: str) -> DataFrame:
    """Page, name and rows of every table of the current release; no rows before the first one."""
    if _releases(spark, path).newest() is None:
        return spark.createDataFrame([], "page string, table_name string, row_count long")
    counts = [dashboard_table(spark, path, name).agg(F.lit(page).alias("page"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, (page, _) in DASHBOARD.items()]
    return reduce(DataFrame.unionByName, counts)


def refresh_dashboard(tables: LendingTables, path: str) -> DataFrame:
    """Build the profile once, derive all dashboard tables from it and publish them together.

    Returns what readers find afterwards.  If the profile breaks one of its invariants, nothing is
    published, the last release stays and a warning names the violations.
    """
    spark = tables.applications.sparkSession
    folder = f"{path.rstrip('/')}/release-{uuid.uuid4().hex}"
    risk_summary(tables).write.parquet(f"{folder}/{PROFILE}")
    profile = spark.read.parquet(f"{folder}/{PROFILE}")
    violations = quality.profile_validation(profile, tables.applications).where("violations > 0").collect()
    if violations:
        logging.getLogger(__name__).warning("dashboard not refreshed: %s", {r["check"]: r["violations"] for r in violations})
        return published_tables(spark, path)
    for name, (_, build) in DASHBOARD.items():
        if name != PROFILE:
            build(tables, profile).write.parquet(f"{folder}/{name}")
    _releases(spark, path).add({"folder": folder})
    return published_tables(spark, path)
