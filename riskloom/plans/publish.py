"""Publishing results as named tables.

Reports read the risk profile from a written table rather than re-deriving
it from the raw tables each time: the write cuts the lineage (a lost executor
re-reads finished files instead of re-running the joins) and every report
scans only the columns it needs from the columnar files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.profile import DEFAULT_LGD, risk_summary
from riskloom.functions.bands import TierRules
from riskloom.plans.records import Records
from riskloom.sources.tables import LendingTables

PROFILE_VIEW = "risk_summary"
TREND_VIEW = "payment_trend"


def named_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table at ``path``, which SQL finds under ``name`` from now on.

    The name is in the session's catalog: other sessions see it, and with a metastore so do other applications.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)


def publish_table(df: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Write ``df`` as a new build below ``path`` and return the written table.

    Earlier builds stay, so a report that was opened before still finishes.  With ``view`` the
    table is also registered under that name for SQL.
    """
    build = f"{path.rstrip('/')}/build-{uuid.uuid4().hex}"
    df.write.parquet(build)
    return named_table(df.sparkSession, build, view) if view else df.sparkSession.read.parquet(build)


def build_profile_table(tables: LendingTables, folder: str, state: list, lgd: float = DEFAULT_LGD,
                        rules: TierRules = TierRules()) -> str:
    """Build the risk profile from the raw tables as a new table under ``folder`` and return its path.

    ``state`` describes the raw tables; it is recorded with the finished build.
    """
    path = f"{folder.rstrip('/')}/risk_profile/build-{uuid.uuid4().hex}"
    risk_summary(tables, lgd, rules).write.parquet(path)
    _builds(tables.applications.sparkSession, folder).add({"path": path, "state": state})
    return path


def built_profile(spark: SparkSession, folder: str, state: list) -> str | None:
    """Where the newest build under ``folder`` lies, by whichever application, or None if it is of other raw tables."""
    newest = _builds(spark, folder).newest()
    return newest["path"] if newest and newest["state"] == state else None


def _builds(spark: SparkSession, folder: str) -> Records:
    return Records(spark, f"{folder.rstrip('/')}/risk_profile_builds")
