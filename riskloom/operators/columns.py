"""The profile's derived columns as tables of their own.

Each function applies one of the profile's column rules to a whole raw table
and returns the key with the derived value, so a rule can be inspected,
tested and reused on its own.  The row-level rules are narrow projections or
filters that stay inside one scan stage with no shuffle, and Spark reads only
the columns they name.  The payment-history rules reduce payments per
applicant (map-side partial counts) before one join to the applications.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.bands import PROFILE_AGE_EDGES, TierRules, age_group, risk_tier
from riskloom.functions.numeric import rnd, whole_years
from riskloom.functions.sqltext import R
from riskloom.operators.features import KEY, dated_payments, late_flag, payment_counts
from riskloom.operators.profile import (
    DEFAULT_LGD, EMPLOYMENT_PLACEHOLDER, RISK_SUMMARY_SQL, customer_expected_loss, debt_to_income, employment_years,
    fill_missing_history, late_payment_rate,
)
from riskloom.operators.trend import payment_horizon


def _key() -> Column:
    return F.col(KEY).cast("bigint").alias("customer_id")


def late_payment_flags(payments: DataFrame) -> DataFrame:
    """Every dated payment row with ``is_late``: 1 when paid after the due day, else 0."""
    return dated_payments(payments).withColumn("is_late", late_flag().cast("int"))


def horizon_payments(payments: DataFrame) -> DataFrame:
    """Dated payment rows due 1 to 60 months away, inclusive (the payment trend's rows)."""
    return payment_horizon(payments)


def applicant_ages(applications: DataFrame) -> DataFrame:
    """Whole years of age per applicant; an unknown birth day gives NULL."""
    return applications.select(_key(), whole_years("days_birth").alias("age_years"))


def employment_tenures(applications: DataFrame, placeholder: int = EMPLOYMENT_PLACEHOLDER,
                       fill: int = 0) -> DataFrame:
    """Whole years employed per applicant, with the source's placeholder offset read as ``fill``."""
    return applications.select(_key(), employment_years(placeholder=placeholder, fill=fill).alias("years_employed"))


def debt_to_income_ratios(applications: DataFrame) -> DataFrame:
    """Loan over annual income to 2 places per applicant; NULL for zero or unknown income."""
    return applications.select(_key(), debt_to_income().alias("debt_to_income_ratio"))


def whole_unit_amounts(applications: DataFrame) -> DataFrame:
    """Loan, income and annuity in whole units per applicant."""
    return applications.select(_key(), rnd("amt_credit", 0).alias("loan_amount"),
                               rnd("amt_income_total", 0).alias("annual_income"),
                               rnd("amt_annuity", 0).alias("monthly_annuity"))


def applicant_age_groups(applications: DataFrame, edges=PROFILE_AGE_EDGES) -> DataFrame:
    """Age in whole years and its profile age group; an unknown age falls in the top group."""
    return applications.select(_key(), whole_years("days_birth").alias("age_years")).withColumn(
        "age_group", age_group("age_years", edges))


def _payment_history(applications: DataFrame, payments: DataFrame) -> DataFrame:
    """Every applicant with dated and late payment counts, zero when it has no dated payment.

    Payments are reduced per applicant before the join, so a hot applicant
    reaches the join as one row.
    """
    counts = payment_counts(payments).select(F.col(KEY).cast("bigint").alias(KEY), "total_installments",
                                             "late_payments")
    apps = applications.select(F.col(KEY).cast("bigint").alias(KEY), "amt_credit")
    return fill_missing_history(apps.join(counts, KEY, "left"), ("total_installments", "late_payments"))


def late_payment_rates(applications: DataFrame, payments: DataFrame) -> DataFrame:
    """Dated payments, late payments and the late share in whole percent per applicant."""
    history = _payment_history(applications, payments)
    return history.select(_key(), "total_installments", "late_payments",
                          late_payment_rate().alias("late_payment_rate_pct"))


def customer_expected_losses(applications: DataFrame, payments: DataFrame, lgd: float = DEFAULT_LGD) -> DataFrame:
    """Late share x LGD x loan per applicant, to whole units; NULL without dated payments."""
    history = _payment_history(applications, payments)
    return history.select(_key(), "total_installments", "late_payments",
                          customer_expected_loss(lgd=lgd).alias("expected_loss"))


def risk_tiers(profile: DataFrame, rules: TierRules = TierRules()) -> DataFrame:
    """The tier rule applied to the profile's rounded overdue days, DTI, refusals and late payments."""
    return profile.select("customer_id", "avg_days_overdue", "debt_to_income_ratio", "num_refusals", "late_payments",
                          risk_tier("avg_days_overdue", "debt_to_income_ratio", "num_refusals", "late_payments",
                                    rules).alias("risk_tier"))


# Reference SQL (DuckDB over the raw tables) for the derived-column tables.
_DATED = "DAYS_INSTALMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL"

DATED_PAYMENTS_SQL = f"SELECT * FROM installment_payments WHERE {_DATED}"

LATE_PAYMENT_FLAG_SQL = f"""
SELECT *, (CASE WHEN DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT THEN 1 ELSE 0 END)::INT AS is_late
FROM installment_payments WHERE {_DATED}"""

PAYMENT_HORIZON_SQL = f"""
SELECT * FROM installment_payments
WHERE {_DATED} AND abs(DAYS_INSTALMENT) / 30.0 BETWEEN 1 AND 60"""

APPLICANT_AGE_SQL = """
SELECT SK_ID_CURR::BIGINT AS customer_id, (abs(DAYS_BIRTH) // 365)::BIGINT AS age_years FROM loan_applications"""

EMPLOYMENT_TENURE_SQL = """
SELECT SK_ID_CURR::BIGINT AS customer_id,
       (CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE abs(DAYS_EMPLOYED) // 365 END)::BIGINT AS years_employed
FROM loan_applications"""

DEBT_TO_INCOME_SQL = f"""
SELECT SK_ID_CURR::BIGINT AS customer_id, {R('AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0)', 2)} AS debt_to_income_ratio
FROM loan_applications"""

ROUNDED_AMOUNTS_SQL = f"""
SELECT SK_ID_CURR::BIGINT AS customer_id, {R('AMT_CREDIT', 0)} AS loan_amount,
       {R('AMT_INCOME_TOTAL', 0)} AS annual_income, {R('AMT_ANNUITY', 0)} AS monthly_annuity
FROM loan_applications"""

AGE_GROUP_SQL = """
WITH a AS (SELECT SK_ID_CURR::BIGINT AS customer_id, (abs(DAYS_BIRTH) // 365)::BIGINT AS age_years
           FROM loan_applications)
SELECT customer_id, age_years,
       CASE WHEN age_years < 30 THEN 'Under 30' WHEN age_years < 45 THEN '30-44'
            WHEN age_years < 60 THEN '45-59' ELSE '60+' END AS age_group
FROM a"""

_HISTORY = f"""
WITH m AS (SELECT SK_ID_CURR, count(*) AS ti, count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS lp
           FROM installment_payments WHERE {_DATED} GROUP BY SK_ID_CURR),
h AS (SELECT a.SK_ID_CURR::BIGINT AS customer_id, a.AMT_CREDIT, coalesce(m.ti, 0)::BIGINT AS ti,
             coalesce(m.lp, 0)::BIGINT AS lp
      FROM loan_applications a LEFT JOIN m ON a.SK_ID_CURR = m.SK_ID_CURR)"""

LATE_PAYMENT_RATE_SQL = f"""{_HISTORY}
SELECT customer_id, ti AS total_installments, lp AS late_payments,
       {R('lp * 100.0 / NULLIF(ti, 0)', 0)} AS late_payment_rate_pct
FROM h"""

CUSTOMER_EXPECTED_LOSS_SQL = f"""{_HISTORY}
SELECT customer_id, ti AS total_installments, lp AS late_payments,
       {R('lp::DOUBLE / NULLIF(ti, 0) * 0.45 * AMT_CREDIT', 0)} AS expected_loss
FROM h"""

RISK_TIER_SQL = f"""
SELECT customer_id, avg_days_overdue, debt_to_income_ratio, num_refusals, late_payments, risk_tier
FROM ({RISK_SUMMARY_SQL}) s"""
