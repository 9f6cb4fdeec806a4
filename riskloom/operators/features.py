"""Per-applicant summaries of the three child tables.

Each child table is reduced to one row per applicant *before* it meets the
applications table.  That is part of the meaning (one profile row per
application) and also the scalable plan: the partial aggregate runs map-side,
so a pooled account holding a tenth of all payment rows still sends one
partial row per task through the shuffle instead of its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import rnd
from riskloom.functions.sqltext import R

KEY = "sk_id_curr"
ACTIVE_STATUS = "Active"
REFUSED_STATUS = "Refused"


def dated_payments(payments: DataFrame) -> DataFrame:
    """Payment rows that carry both a due day and a paid day.

    A never-paid installment has no paid day and is therefore never late.
    """
    return payments.where(F.col("days_instalment").isNotNull() & F.col("days_entry_payment").isNotNull())


def late_flag() -> Column:
    """True when the payment came strictly after the due day (paying on the day is on time)."""
    return F.col("days_entry_payment") > F.col("days_instalment")


def bureau_features(bureau: DataFrame) -> DataFrame:
    """Credits, exactly-'Active' credits, mean days overdue and summed exposure per applicant.

    Repeated rows count each time; status text is compared exactly.  Sums of
    an all-NULL amount column stay NULL.
    """
    return (bureau.groupBy(F.col(KEY).alias(KEY))
            .agg(F.count(F.lit(1)).alias("num_bureau_credits"),
                 F.count_if(F.col("credit_active") == ACTIVE_STATUS).alias("active_credits"),
                 F.avg("credit_day_overdue").alias("_avg_overdue"),
                 F.sum("amt_credit_sum").alias("_exposure"),
                 F.sum("amt_credit_sum_overdue").alias("_overdue_amt"))
            .select(F.col(KEY).cast("bigint").alias(KEY),
                    "num_bureau_credits", "active_credits",
                    rnd("_avg_overdue", 1).alias("avg_days_overdue"),
                    rnd("_exposure", 0).alias("total_bureau_exposure"),
                    rnd("_overdue_amt", 0).alias("total_overdue_amt")))


def previous_application_features(prior: DataFrame) -> DataFrame:
    """Distinct earlier applications, exactly-'Refused' rows and mean granted credit per applicant.

    Applications are distinct ids while refusals are rows, so three refused
    copies of one application give 1 application and 3 refusals.
    """
    return (prior.groupBy(F.col(KEY).alias(KEY))
            .agg(F.count_distinct("sk_id_prev").alias("num_prev_applications"),
                 F.count_if(F.col("name_contract_status") == REFUSED_STATUS).alias("num_refusals"),
                 F.avg("amt_credit").alias("_avg_credit"))
            .select(F.col(KEY).cast("bigint").alias(KEY), "num_prev_applications", "num_refusals",
                    rnd("_avg_credit", 0).alias("avg_prev_credit")))


def payment_counts(payments: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Unrounded running figures of dated payments per applicant (and optional extra keys).

    The figures are additive (count, late count, amount sum and amount
    count), so loads and stream batches can be merged by adding them.
    """
    return (dated_payments(payments)
            .groupBy(F.col(KEY).alias(KEY), *extra_keys)
            .agg(F.count(F.lit(1)).alias("total_installments"),
                 F.count_if(late_flag()).alias("late_payments"),
                 F.sum("amt_payment").alias("paid_sum"),
                 F.count("amt_payment").alias("paid_count")))


def payment_features(payments: DataFrame) -> DataFrame:
    """Dated payments, late payments and mean amount paid per applicant."""
    return finish_payment_features(payment_counts(payments))


def finish_payment_features(counts: DataFrame) -> DataFrame:
    """Turn additive payment figures into the published payment features."""
    return counts.select(F.col(KEY).cast("bigint").alias(KEY), "total_installments", "late_payments",
                         rnd(F.try_divide(F.col("paid_sum"), F.col("paid_count")), 0)
                         .alias("avg_payment_amount"))


# Reference SQL (DuckDB over the raw tables) for the three per-applicant summaries.
BUREAU_FEATURES_SQL = f"""
SELECT SK_ID_CURR::BIGINT AS sk_id_curr,
       count(*)::BIGINT AS num_bureau_credits,
       count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active')::BIGINT AS active_credits,
       {R('avg(CREDIT_DAY_OVERDUE)', 1)} AS avg_days_overdue,
       {R('sum(AMT_CREDIT_SUM)', 0)} AS total_bureau_exposure,
       {R('sum(AMT_CREDIT_SUM_OVERDUE)', 0)} AS total_overdue_amt
FROM bureau_credits GROUP BY SK_ID_CURR
"""

PREVIOUS_APPLICATION_FEATURES_SQL = f"""
SELECT SK_ID_CURR::BIGINT AS sk_id_curr,
       count(DISTINCT SK_ID_PREV)::BIGINT AS num_prev_applications,
       count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused')::BIGINT AS num_refusals,
       {R('avg(AMT_CREDIT)', 0)} AS avg_prev_credit
FROM prior_applications GROUP BY SK_ID_CURR
"""

PAYMENT_FEATURES_SQL = f"""
SELECT SK_ID_CURR::BIGINT AS sk_id_curr,
       count(*)::BIGINT AS total_installments,
       count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT)::BIGINT AS late_payments,
       {R('avg(AMT_PAYMENT)', 0)} AS avg_payment_amount
FROM installment_payments
WHERE DAYS_INSTALMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL
GROUP BY SK_ID_CURR
"""
