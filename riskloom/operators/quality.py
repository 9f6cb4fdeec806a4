"""Data-quality reports: raw-table checks, orphan child rows and profile invariants.

Orphan detection reduces each child table to (applicant, rows) first and only
then anti-joins the applicant keys, so a key holding a large share of a
child table reaches the join as one row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.joins import join_dimension
from riskloom.operators.features import KEY
from riskloom.operators.profile import RISK_SUMMARY_SQL
from riskloom.sources.tables import APPLICATIONS, BUREAU, PAYMENTS, PRIOR, LendingTables

# Status texts the source system knows; anything else is a data error.
BUREAU_STATUSES = ("Closed", "Active", "Sold", "Bad debt")
PRIOR_STATUSES = ("Approved", "Refused", "Canceled", "Unused offer")
EMPLOYMENT_PLACEHOLDER = 365243


def _applicant_keys(applications: DataFrame) -> DataFrame:
    return applications.select(F.col(KEY).cast("bigint").alias(KEY)).distinct()


def orphan_counts(child: DataFrame, applications: DataFrame) -> DataFrame:
    """Rows per child key whose key matches no application."""
    per_key = child.groupBy(F.col(KEY).cast("bigint").alias(KEY)).agg(F.count(F.lit(1)).alias("orphan_rows"))
    return per_key.join(_applicant_keys(applications), KEY, "left_anti")


def orphan_rows(child: DataFrame, applications: DataFrame) -> DataFrame:
    """The whole rows of ``child`` whose key matches no application.

    The few orphan keys are taken to the rows, so an account with many rows stays spread over its tasks.
    """
    return join_dimension(child, orphan_counts(child, applications).select(KEY), [KEY], how="inner")


def orphan_child_rows(orphans: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (child table, orphan key) with the key's row count, from the ``orphan_rows`` of each table."""
    parts = [rows.groupBy(F.col(KEY).cast("bigint").alias(KEY)).agg(F.count(F.lit(1)).alias("orphan_rows"))
             .select(F.lit(name).alias("source_table"), KEY, "orphan_rows") for name, rows in orphans.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("source_table", KEY)


def _child_checks(name: str, df: DataFrame, applications: DataFrame, status_col: str | None,
                  statuses: tuple[str, ...] | None) -> DataFrame:
    """Orphan, repeated and status (or undated) counts of one child table from one whole-row grouping.

    Grouping on every column gives each distinct row with its copies; the
    repeated rows, the status test and the orphan keys are then all read
    from that grouped table, and the grouping's shuffle is reused by both
    branches of the plan, so the raw table is scanned once.
    """
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    if status_col:
        bad = ~F.coalesce(F.col(status_col).isin(list(statuses)), F.lit(False))
        third = "status_variants"
    else:
        bad = F.col("days_instalment").isNull() | F.col("days_entry_payment").isNull()
        third = "undated_rows"
    counts = grouped.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_rows"),
                         F.coalesce(F.sum(F.when(bad, F.col("_copies"))), F.lit(0)).alias(third))
    per_key = grouped.groupBy(F.col(KEY).cast("bigint").alias(KEY)).agg(F.sum("_copies").alias("_rows"))
    orphans = (per_key.join(_applicant_keys(applications), KEY, "left_anti")
               .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations"))
               .select(F.lit("orphan_rows").alias("check"), "violations"))
    others = counts.selectExpr(f"stack(2, 'repeated_rows', repeated_rows, '{third}', {third}) AS (check, violations)")
    return (orphans.unionByName(others)
            .select(F.lit(name).alias("table_name"), "check", F.col("violations").cast("bigint")))


def staging_quality_checks(tables: LendingTables) -> DataFrame:
    """The fixed list of data-quality counts over the raw tables (exact text comparisons).

    Applications: employment placeholder, zero income, unknown birth day and
    unknown income type.  Each child table: orphan rows, repeated rows, and
    status variants (bureau and prior applications) or undated rows
    (payments).
    """
    a = tables.applications
    app = a.agg(
        F.count_if(F.col("days_employed") == EMPLOYMENT_PLACEHOLDER).alias("employment_placeholder"),
        F.count_if(F.col("amt_income_total") == 0).alias("zero_income"),
        F.count_if(F.col("days_birth").isNull()).alias("null_birth"),
        F.count_if(F.col("name_income_type").isNull()).alias("null_income_type"))
    app_rows = app.selectExpr(
        "stack(4, 'employment_placeholder', employment_placeholder, 'zero_income', zero_income, "
        "'null_birth', null_birth, 'null_income_type', null_income_type) AS (check, violations)")
    out = app_rows.select(F.lit(APPLICATIONS).alias("table_name"), "check", F.col("violations").cast("bigint"))
    children = ((BUREAU, tables.bureau, "credit_active", BUREAU_STATUSES),
                (PRIOR, tables.prior, "name_contract_status", PRIOR_STATUSES),
                (PAYMENTS, tables.payments, None, None))
    for name, df, status_col, statuses in children:
        out = out.unionByName(_child_checks(name, df, a, status_col, statuses))
    return out


PROFILE_CHECKS = ("row_count_difference", "duplicate_customers", "late_exceeds_total", "active_exceeds_credits",
                  "missing_tier", "el_without_payments", "negative_expected_loss")


def profile_validation(profile: DataFrame, applications: DataFrame) -> DataFrame:
    """Seven invariant counts of a built profile; all are 0 on a correct profile."""
    p = profile.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("customer_id").alias("_distinct"),
        F.count_if(F.col("late_payments") > F.col("total_installments")).alias("late_exceeds_total"),
        F.count_if(F.col("active_credits") > F.col("num_bureau_credits")).alias("active_exceeds_credits"),
        F.count_if(F.col("risk_tier").isNull() | F.col("age_group").isNull()).alias("missing_tier"),
        F.count_if(F.col("expected_loss").isNotNull() & (F.col("total_installments") == 0))
        .alias("el_without_payments"),
        F.count_if(F.col("expected_loss") < 0).alias("negative_expected_loss"))
    checks = p.select((F.col("_rows") - F.col("_distinct")).alias("duplicate_customers"), *PROFILE_CHECKS[2:])
    entries = ", ".join(f"'{c}', {c}" for c in PROFILE_CHECKS[1:])
    rest = checks.selectExpr(f"stack({len(PROFILE_CHECKS) - 1}, {entries}) AS (check, violations)")
    # Each profile row adds 1 and each application row subtracts 1, so |sum| is the difference.
    sizes = (profile.select(F.lit(1).alias("_sign")).unionByName(applications.select(F.lit(-1).alias("_sign")))
             .agg(F.abs(F.sum("_sign")).alias("violations"))
             .select(F.lit("row_count_difference").alias("check"), "violations"))
    return sizes.unionByName(rest).select("check", F.col("violations").cast("bigint"))


def write_profile_status(report: DataFrame, path: str) -> str:
    """Write ``publishable`` or ``not publishable`` at ``path`` from a validation report; return it."""
    bad = report.agg(F.coalesce(F.sum(F.when(F.col("violations") > 0, 1)), F.lit(0)).alias("n"))
    status = bad.select(F.when(F.col("n") == 0, F.lit("publishable")).otherwise(F.lit("not publishable"))
                        .alias("value"))
    status.coalesce(1).write.mode("overwrite").text(path)
    return report.sparkSession.read.text(path).first().value


# Reference SQL (DuckDB over the raw tables) for the quality reports.
def _orphans(table: str) -> str:
    return (f"SELECT '{table}' AS source_table, SK_ID_CURR::BIGINT AS sk_id_curr, count(*)::BIGINT AS orphan_rows "
            f"FROM {table} WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM loan_applications) GROUP BY SK_ID_CURR")


ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL\n".join(_orphans(t) for t in (BUREAU, PRIOR, PAYMENTS))


def _child_checks_sql(table: str, status_col: str | None, statuses: tuple[str, ...] | None) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, 'orphan_rows' AS check, count(*)::BIGINT AS violations FROM {table} "
        f"WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM loan_applications)",
        f"SELECT '{table}', 'repeated_rows', ((SELECT count(*) FROM {table}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT",
    ]
    if status_col:
        listed = ", ".join(f"'{s}'" for s in statuses)
        parts.append(f"SELECT '{table}', 'status_variants', count(*)::BIGINT FROM {table} "
                     f"WHERE {status_col} IS NULL OR {status_col} NOT IN ({listed})")
    else:
        parts.append(f"SELECT '{table}', 'undated_rows', count(*)::BIGINT FROM {table} "
                     f"WHERE DAYS_INSTALMENT IS NULL OR DAYS_ENTRY_PAYMENT IS NULL")
    return "\nUNION ALL\n".join(parts)


STAGING_QUALITY_CHECKS_SQL = "\nUNION ALL\n".join([
    f"SELECT '{APPLICATIONS}' AS table_name, 'employment_placeholder' AS check, "
    f"count(*) FILTER (WHERE DAYS_EMPLOYED = 365243)::BIGINT AS violations FROM loan_applications",
    f"SELECT '{APPLICATIONS}', 'zero_income', count(*) FILTER (WHERE AMT_INCOME_TOTAL = 0)::BIGINT FROM loan_applications",
    f"SELECT '{APPLICATIONS}', 'null_birth', count(*) FILTER (WHERE DAYS_BIRTH IS NULL)::BIGINT FROM loan_applications",
    f"SELECT '{APPLICATIONS}', 'null_income_type', count(*) FILTER (WHERE NAME_INCOME_TYPE IS NULL)::BIGINT "
    f"FROM loan_applications",
    _child_checks_sql(BUREAU, "CREDIT_ACTIVE", BUREAU_STATUSES),
    _child_checks_sql(PRIOR, "NAME_CONTRACT_STATUS", PRIOR_STATUSES),
    _child_checks_sql(PAYMENTS, None, None),
])

PROFILE_VALIDATION_SQL = f"""
WITH profile AS ({RISK_SUMMARY_SQL})
SELECT 'row_count_difference' AS check,
       abs((SELECT count(*) FROM profile) - (SELECT count(*) FROM loan_applications))::BIGINT AS violations
UNION ALL SELECT 'duplicate_customers', (count(*) - count(DISTINCT customer_id))::BIGINT FROM profile
UNION ALL SELECT 'late_exceeds_total', count(*) FILTER (WHERE late_payments > total_installments)::BIGINT FROM profile
UNION ALL SELECT 'active_exceeds_credits', count(*) FILTER (WHERE active_credits > num_bureau_credits)::BIGINT
  FROM profile
UNION ALL SELECT 'missing_tier', count(*) FILTER (WHERE risk_tier IS NULL OR age_group IS NULL)::BIGINT FROM profile
UNION ALL SELECT 'el_without_payments',
  count(*) FILTER (WHERE expected_loss IS NOT NULL AND total_installments = 0)::BIGINT FROM profile
UNION ALL SELECT 'negative_expected_loss', count(*) FILTER (WHERE expected_loss < 0)::BIGINT FROM profile"""
