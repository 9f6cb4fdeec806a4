"""The per-applicant risk profile and its smaller relatives.

``risk_summary`` is the flagship job: the three child tables are reduced per
applicant (``operators.features``), left-joined to the applications on
``sk_id_curr`` and turned into 26 columns of demographics, history, risk tier
and customer expected loss.  Every join input is already one row per key, so
the joins are plain sort-merge joins on an evenly spread key; the aggregates
come out hash-partitioned on that key, so only the applications side moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.bands import PROFILE_AGE_EDGES, TierRules
from riskloom.functions.numeric import rnd, rnd_sql, safe_div, whole_years
from riskloom.functions.ordering import limit_rows
from riskloom.functions.sqltext import R
from riskloom.operators.features import (
    KEY,
    bureau_features,
    payment_features,
    previous_application_features,
)
from riskloom.sources.tables import LendingTables

# Day offset the source uses in place of a job start for pensioners and the unemployed.
EMPLOYMENT_PLACEHOLDER = 365243
# Loss given default applied to a customer's loan in the customer expected loss.
DEFAULT_LGD = 0.45

PROFILE_COLUMNS = (
    "customer_id", "defaulted", "age_years", "gender", "education", "income_type", "family_status",
    "num_children", "years_employed", "loan_type", "loan_amount", "annual_income", "monthly_annuity",
    "debt_to_income_ratio", "num_bureau_credits", "active_credits", "avg_days_overdue",
    "total_bureau_exposure", "num_prev_applications", "num_refusals", "total_installments",
    "late_payments", "late_payment_rate_pct", "age_group", "risk_tier", "expected_loss",
)


def employment_years(days_employed: str = "days_employed", placeholder: int = EMPLOYMENT_PLACEHOLDER,
                     fill: int = 0):
    """Whole years employed; the placeholder offset becomes ``fill`` (tested before ``abs``)."""
    d = F.col(days_employed)
    return F.when(d == placeholder, F.lit(fill).cast("bigint")).otherwise(whole_years(d))


def debt_to_income(credit: str = "amt_credit", income: str = "amt_income_total"):
    """Loan over annual income to 2 places, NULL for zero income."""
    return rnd(safe_div(credit, income), 2)


def late_payment_rate(late: str = "late_payments", total: str = "total_installments"):
    """Late payments as a whole percentage of dated payments; NULL without payments."""
    return rnd(F.try_divide(F.col(late).cast("double") * F.lit(100.0), F.col(total).cast("double")), 0)


def customer_expected_loss(late: str = "late_payments", total: str = "total_installments",
                           credit: str = "amt_credit", lgd: float = DEFAULT_LGD):
    """Unrounded late share x LGD x unrounded loan, to whole units; NULL without payments."""
    share = F.try_divide(F.col(late).cast("double"), F.col(total).cast("double"))
    return rnd(share * F.lit(float(lgd)) * F.col(credit), 0)


def rounded_amounts(df: DataFrame, cols=("amt_credit", "amt_income_total", "amt_annuity")) -> DataFrame:
    """Replace money columns by their whole-unit values."""
    return df.withColumns({c: rnd(c, 0) for c in cols})


def fill_missing_history(df: DataFrame, cols) -> DataFrame:
    """Zero-fill history columns left NULL by the left joins (applicants without such rows)."""
    return df.fillna(0, subset=list(cols))


def assemble_profile(applications: DataFrame, bureau: DataFrame, prior: DataFrame,
                     payments: DataFrame, lgd: float = DEFAULT_LGD,
                     rules: TierRules = TierRules()) -> DataFrame:
    """Join per-applicant features to the applications and derive the 26 profile columns.

    ``bureau``, ``prior`` and ``payments`` are already one row per applicant
    (``bureau_features``, ``previous_application_features`` and anything with
    ``total_installments`` and ``late_payments``).
    """
    apps = applications.select(
        F.col("sk_id_curr").cast("bigint").alias(KEY), F.col("target").cast("bigint").alias("target"),
        "days_birth", "code_gender", "name_education_type", "name_income_type", "name_family_status",
        "cnt_children", "days_employed", "name_contract_type", "amt_credit", "amt_income_total",
        "amt_annuity")
    b = bureau.select(KEY, "num_bureau_credits", "active_credits", "avg_days_overdue",
                      "total_bureau_exposure")
    p = prior.select(KEY, "num_prev_applications", "num_refusals")
    m = payments.select(KEY, "total_installments", "late_payments")
    joined = apps.join(b, KEY, "left").join(p, KEY, "left").join(m, KEY, "left")

    ov, nb, ac, ex = ("coalesce(avg_days_overdue, 0D)", "coalesce(num_bureau_credits, 0)",
                      "coalesce(active_credits, 0)", "coalesce(total_bureau_exposure, 0D)")
    npv, nr, ti, lp = ("coalesce(num_prev_applications, 0)", "coalesce(num_refusals, 0)",
                       "coalesce(total_installments, 0)", "coalesce(late_payments, 0)")
    filled = joined.selectExpr(
        "*", f"{ov} AS _ov", f"{nb} AS _nb", f"{ac} AS _ac", f"{ex} AS _ex", f"{npv} AS _np", f"{nr} AS _nr",
        f"CAST({ti} AS bigint) AS _ti", f"CAST({lp} AS bigint) AS _lp",
        "CAST(floor(abs(days_birth) / 365) AS bigint) AS _age",
        f"{rnd_sql('try_divide(CAST(amt_credit AS DOUBLE), CAST(amt_income_total AS DOUBLE))', 2)} AS _dti")
    r = rules
    high = (f"_ov > {r.high_overdue_days} OR _dti > {r.high_dti} OR _nr > {r.high_refusals} "
            f"OR _lp > {r.high_late}")
    medium = (f"_ov > {r.medium_overdue_days} OR _dti > {r.medium_dti} OR _nr > {r.medium_refusals} "
              f"OR _lp > {r.medium_late}")
    e1, e2, e3 = PROFILE_AGE_EDGES
    return filled.selectExpr(
        f"{KEY} AS customer_id", "target AS defaulted", "_age AS age_years", "code_gender AS gender",
        "name_education_type AS education", "name_income_type AS income_type",
        "name_family_status AS family_status", "CAST(cnt_children AS bigint) AS num_children",
        f"CASE WHEN days_employed = {EMPLOYMENT_PLACEHOLDER} THEN CAST(0 AS bigint) "
        "ELSE CAST(floor(abs(days_employed) / 365) AS bigint) END AS years_employed",
        "name_contract_type AS loan_type",
        f"{rnd_sql('amt_credit', 0)} AS loan_amount", f"{rnd_sql('amt_income_total', 0)} AS annual_income",
        f"{rnd_sql('amt_annuity', 0)} AS monthly_annuity", "_dti AS debt_to_income_ratio",
        "CAST(_nb AS bigint) AS num_bureau_credits", "CAST(_ac AS bigint) AS active_credits",
        "CAST(_ov AS double) AS avg_days_overdue", "CAST(_ex AS double) AS total_bureau_exposure",
        "CAST(_np AS bigint) AS num_prev_applications", "CAST(_nr AS bigint) AS num_refusals",
        "_ti AS total_installments", "_lp AS late_payments",
        f"{rnd_sql('try_divide(CAST(_lp AS DOUBLE) * 100.0D, CAST(_ti AS DOUBLE))', 0)} AS late_payment_rate_pct",
        f"CASE WHEN _age < {e1} THEN 'Under {e1}' WHEN _age < {e2} THEN '{e1}-{e2 - 1}' "
        f"WHEN _age < {e3} THEN '{e2}-{e3 - 1}' ELSE '{e3}+' END AS age_group",
        f"CASE WHEN {high} THEN 'High Risk' WHEN {medium} THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_tier",
        f"{rnd_sql(f'try_divide(CAST(_lp AS DOUBLE), CAST(_ti AS DOUBLE)) * {float(lgd)}D * amt_credit', 0)}"
        " AS expected_loss",
    )


def risk_summary(tables: LendingTables, lgd: float = DEFAULT_LGD,
                 rules: TierRules = TierRules()) -> DataFrame:
    """The 26-column risk profile, one row per application row."""
    return assemble_profile(tables.applications, bureau_features(tables.bureau),
                            previous_application_features(tables.prior),
                            payment_features(tables.payments), lgd, rules)


def credit_history_profile(tables: LendingTables) -> DataFrame:
    """Applicant, unrounded loan and income, DTI, segments and bureau and earlier-loan summaries.

    History columns are 0 when the applicant has no such rows.
    """
    apps = tables.applications.select(
        F.col("sk_id_curr").cast("bigint").alias(KEY), "target", "days_birth", "amt_income_total",
        "amt_credit", "name_income_type", "name_education_type")
    b = bureau_features(tables.bureau).select(KEY, "num_bureau_credits", "active_credits",
                                              "avg_days_overdue")
    p = previous_application_features(tables.prior).select(KEY, "num_prev_applications",
                                                           "num_refusals", "avg_prev_credit")
    j = apps.join(b, KEY, "left").join(p, KEY, "left")
    return j.select(
        F.col(KEY),
        F.col("target").cast("bigint").alias("defaulted"),
        whole_years("days_birth").alias("age_years"),
        F.col("amt_income_total").cast("double").alias("annual_income"),
        F.col("amt_credit").cast("double").alias("loan_amount"),
        debt_to_income().alias("debt_to_income_ratio"),
        "name_income_type", "name_education_type",
        F.coalesce("num_bureau_credits", F.lit(0)).cast("bigint").alias("num_bureau_credits"),
        F.coalesce("active_credits", F.lit(0)).cast("bigint").alias("num_active_credits"),
        F.coalesce("avg_days_overdue", F.lit(0.0)).alias("avg_days_overdue"),
        F.coalesce("num_prev_applications", F.lit(0)).cast("bigint").alias("num_prev_loans"),
        F.coalesce("num_refusals", F.lit(0)).cast("bigint").alias("num_refused_loans"),
        F.coalesce("avg_prev_credit", F.lit(0.0)).alias("avg_prev_loan_amount"),
    )


def applicant_preview(applications: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` applicants with the smallest keys: key, loan, income and label."""
    preview = applications.select(F.col("sk_id_curr").cast("bigint").alias(KEY),
                                  F.col("amt_credit").cast("double").alias("loan_amount"),
                                  F.col("amt_income_total").cast("double").alias("annual_income"),
                                  F.col("target").cast("bigint").alias("defaulted"))
    return limit_rows(preview, n, KEY)


# Reference SQL (DuckDB over the raw tables) for the 26-column profile.
RISK_SUMMARY_SQL = f"""
WITH b AS (
  SELECT SK_ID_CURR, count(*) AS nb, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ac,
         {R('avg(CREDIT_DAY_OVERDUE)', 1)} AS ov, {R('sum(AMT_CREDIT_SUM)', 0)} AS ex
  FROM bureau_credits GROUP BY SK_ID_CURR),
p AS (
  SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS np,
         count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS nr
  FROM prior_applications GROUP BY SK_ID_CURR),
m AS (
  SELECT SK_ID_CURR, count(*) AS ti,
         count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS lp
  FROM installment_payments
  WHERE DAYS_INSTALMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL GROUP BY SK_ID_CURR),
j AS (
  SELECT a.*, coalesce(b.nb, 0) AS nb, coalesce(b.ac, 0) AS ac, coalesce(b.ov, 0) AS ov,
         coalesce(b.ex, 0) AS ex, coalesce(p.np, 0) AS np, coalesce(p.nr, 0) AS nr,
         coalesce(m.ti, 0) AS ti, coalesce(m.lp, 0) AS lp,
         (abs(a.DAYS_BIRTH) // 365)::BIGINT AS age,
         {R('a.AMT_CREDIT / NULLIF(a.AMT_INCOME_TOTAL, 0)', 2)} AS dti
  FROM loan_applications a
  LEFT JOIN b ON a.SK_ID_CURR = b.SK_ID_CURR
  LEFT JOIN p ON a.SK_ID_CURR = p.SK_ID_CURR
  LEFT JOIN m ON a.SK_ID_CURR = m.SK_ID_CURR)
SELECT SK_ID_CURR::BIGINT AS customer_id, TARGET::BIGINT AS defaulted, age AS age_years,
       CODE_GENDER AS gender, NAME_EDUCATION_TYPE AS education, NAME_INCOME_TYPE AS income_type,
       NAME_FAMILY_STATUS AS family_status, CNT_CHILDREN::BIGINT AS num_children,
       (CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE abs(DAYS_EMPLOYED) // 365 END)::BIGINT
         AS years_employed,
       NAME_CONTRACT_TYPE AS loan_type,
       {R('AMT_CREDIT', 0)} AS loan_amount, {R('AMT_INCOME_TOTAL', 0)} AS annual_income,
       {R('AMT_ANNUITY', 0)} AS monthly_annuity, dti AS debt_to_income_ratio,
       nb::BIGINT AS num_bureau_credits, ac::BIGINT AS active_credits, ov::DOUBLE AS avg_days_overdue,
       ex::DOUBLE AS total_bureau_exposure, np::BIGINT AS num_prev_applications,
       nr::BIGINT AS num_refusals, ti::BIGINT AS total_installments, lp::BIGINT AS late_payments,
       {R('lp * 100.0 / NULLIF(ti, 0)', 0)} AS late_payment_rate_pct,
       CASE WHEN age < 30 THEN 'Under 30' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
            ELSE '60+' END AS age_group,
       CASE WHEN ov > 30 OR dti > 5 OR nr > 2 OR lp > 5 THEN 'High Risk'
            WHEN ov > 5 OR dti > 3 OR nr > 0 OR lp > 2 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_tier,
       {R('lp::DOUBLE / NULLIF(ti, 0) * 0.45 * AMT_CREDIT', 0)} AS expected_loss
FROM j
"""

CREDIT_HISTORY_PROFILE_SQL = f"""
WITH b AS (SELECT SK_ID_CURR, count(*) AS nb, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ac,
                  {R('avg(CREDIT_DAY_OVERDUE)', 1)} AS ov
           FROM bureau_credits GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS np,
             count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS nr, {R('avg(AMT_CREDIT)', 0)} AS avg_credit
      FROM prior_applications GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR::BIGINT AS sk_id_curr, a.TARGET::BIGINT AS defaulted,
       (abs(a.DAYS_BIRTH) // 365)::BIGINT AS age_years, a.AMT_INCOME_TOTAL::DOUBLE AS annual_income,
       a.AMT_CREDIT::DOUBLE AS loan_amount, {R('a.AMT_CREDIT / NULLIF(a.AMT_INCOME_TOTAL, 0)', 2)} AS debt_to_income_ratio,
       a.NAME_INCOME_TYPE AS name_income_type, a.NAME_EDUCATION_TYPE AS name_education_type,
       coalesce(b.nb, 0)::BIGINT AS num_bureau_credits, coalesce(b.ac, 0)::BIGINT AS num_active_credits,
       coalesce(b.ov, 0)::DOUBLE AS avg_days_overdue, coalesce(p.np, 0)::BIGINT AS num_prev_loans,
       coalesce(p.nr, 0)::BIGINT AS num_refused_loans, coalesce(p.avg_credit, 0)::DOUBLE AS avg_prev_loan_amount
FROM loan_applications a
LEFT JOIN b ON a.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN p ON a.SK_ID_CURR = p.SK_ID_CURR"""

APPLICANT_PREVIEW_SQL = """
SELECT SK_ID_CURR::BIGINT AS sk_id_curr, AMT_CREDIT::DOUBLE AS loan_amount, AMT_INCOME_TOTAL::DOUBLE AS annual_income,
       TARGET::BIGINT AS defaulted
FROM loan_applications ORDER BY SK_ID_CURR LIMIT 10"""
