"""Keeping the risk profile current as payments arrive, without rebuilding it.

The profile is a table of versions.  The first is a full build.  Merging a payment load writes
only the applicants whose figures it changes, as the next version; readers take the newest row
of every applicant.  ``compact_profile`` writes all current rows as one complete version from
time to time, after which readers skip the older ones.

A version counts once its record is written, after all its files; the record names the load.  A load that
was merged since the last full build is skipped, and one that was stopped while its files were put in place
left no record, so each load counts exactly once however often it is run.  Old versions are never removed, so a
report that is running still finishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.bands import TierRules, risk_tier
from riskloom.operators.features import KEY, bureau_features, payment_counts, previous_application_features
from riskloom.operators.profile import (
    DEFAULT_LGD,
    PROFILE_COLUMNS,
    assemble_profile,
    customer_expected_loss,
    late_payment_rate,
)
from riskloom.plans.records import Records
from riskloom.sources.tables import LendingTables

BUILD = "build"


def _records(spark: SparkSession, path: str) -> Records:
    return Records(spark, f"{path.rstrip('/')}/_versions")  # Parquet readers pass over names with an underscore


def _write(rows: DataFrame, path: str, load_id: str, complete: bool) -> None:
    """Write the next version and then its record; what a stopped write left under that number is replaced."""
    records = _records(rows.sparkSession, path)
    version = (records.numbers() or [-1])[-1] + 1
    rows.select(*PROFILE_COLUMNS).write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={version}")
    records.add({"load_id": load_id, "complete": complete}, version)


def _current(spark: SparkSession, path: str) -> tuple[DataFrame, set[str]]:
    """All rows since the newest complete version, and the loads merged since the last build."""
    records, versions, loads = _records(spark, path), [], set()
    complete = False
    for version in reversed(records.numbers()):
        record = records.read(version)
        if not complete:
            versions.append(f"{path.rstrip('/')}/version={version}")
        complete = complete or record["complete"]
        if record["load_id"] == BUILD:
            break
        loads.add(record["load_id"])
    return spark.read.option("basePath", path).parquet(*versions), loads


def _newest(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct(*PROFILE_COLUMNS), "version").alias("row")
    return rows.groupBy("customer_id").agg(newest).select("row.*")


def build_versioned_profile(tables: LendingTables, path: str, lgd: float = DEFAULT_LGD,
                            rules: TierRules = TierRules()) -> DataFrame:
    """Build the profile from the tables (payments = the loads so far) into the table at ``path``."""
    profile = assemble_profile(tables.applications, bureau_features(tables.bureau),
                               previous_application_features(tables.prior), payment_counts(tables.payments),
                               lgd, rules)
    spark = profile.sparkSession
    _write(profile, path, BUILD, True)
    return read_profile(spark, path)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """The newest row of every applicant."""
    return _newest(_current(spark, path)[0])


def merge_payment_load(path: str, load: DataFrame, applications: DataFrame, load_id: str,
                       lgd: float = DEFAULT_LGD, rules: TierRules = TierRules()) -> DataFrame:
    """Add the payments of ``load`` to the profile at ``path``; return the current profile."""
    spark = load.sparkSession
    table, merged = _current(spark, path)
    if load_id in merged:
        return read_profile(spark, path)
    delta = (payment_counts(load).where("total_installments > 0")
             .select(F.col(KEY).alias("customer_id"), F.col("total_installments").alias("_more"),
                     F.col("late_payments").alias("_more_late")))
    credit = applications.select(F.col("sk_id_curr").cast("bigint").alias("customer_id"), F.col("amt_credit").alias("_credit"))
    # only the load's applicants are looked up among the versions
    known = _newest(table.join(delta.select("customer_id"), "customer_id", "left_semi"))
    changed = known.join(delta, "customer_id").join(credit, "customer_id", "left").withColumns({
        "_all": (F.col("total_installments") + F.col("_more")).cast("bigint"),
        "_late": (F.col("late_payments") + F.col("_more_late")).cast("bigint")})
    updates = {
        "total_installments": F.col("_all"),
        "late_payments": F.col("_late"),
        "late_payment_rate_pct": late_payment_rate("_late", "_all"),
        "expected_loss": customer_expected_loss("_late", "_all", "_credit", lgd),
        "risk_tier": risk_tier("avg_days_overdue", "debt_to_income_ratio", "num_refusals", "_late", rules),
    }
    rows = changed.select(*[updates.get(c, F.col(c)).alias(c) for c in PROFILE_COLUMNS])
    _write(rows, path, load_id, False)
    return read_profile(spark, path)


def compact_profile(spark: SparkSession, path: str) -> DataFrame:
    """Write all current rows as one complete version, from which later reads start.

    A load merged before keeps its own version and stays known.
    """
    _write(read_profile(spark, path), path, "compaction", True)
    return read_profile(spark, path)
