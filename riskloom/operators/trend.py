"""Late-payment trend by 30-day bucket of the due day.

A payment counts when both days are known and its due day lies 1 to 60
months (30 to 1800 days) from the application.  The bucket is the distance in
months rounded half-to-even, so days 45 and 75 both land in bucket 2 and the
two end buckets are half as wide as the others.  A higher bucket lies further
in the past.

The horizon test is repeated as a plain range on ``days_instalment`` so the
Parquet reader can skip row groups; the exact test on the quotient still
decides.  Segment and tier slices pre-aggregate payments to
(applicant, bucket) before joining the applicant's attribute, so a pooled
account with a tenth of all rows reaches the join as at most 60 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.numeric import rnd
from riskloom.functions.sqltext import PCT, R
from riskloom.operators.profile import RISK_SUMMARY_SQL
from riskloom.operators.features import KEY, dated_payments, late_flag

BUCKET_DAYS = 30
FIRST_BUCKET = 1
LAST_BUCKET = 60


def payment_horizon(payments: DataFrame, days: int = BUCKET_DAYS, lo: int = FIRST_BUCKET,
                    hi: int = LAST_BUCKET, mode: str = "half_even") -> DataFrame:
    """Dated payments due ``lo`` to ``hi`` buckets away, inclusive.

    The distance is a real quotient, or a whole-month quotient with
    ``mode="floor"`` (the reading for integer day offsets).
    """
    due = F.col("days_instalment")
    months = F.abs(due) / F.lit(float(days))
    lo_days, hi_days = float(lo * days), float(hi * days)
    if mode == "floor":
        months = F.floor(months)
        hi_days = float((hi + 1) * days)
    prunable = ((due >= -hi_days) & (due <= -lo_days)) | ((due >= lo_days) & (due <= hi_days))
    return dated_payments(payments).where(prunable & months.between(float(lo), float(hi)))


def month_bucket(days: int = BUCKET_DAYS, mode: str = "half_even") -> Column:
    """Bucket number of the due day; ``mode="floor"`` reads the offset as whole months instead."""
    months = F.abs(F.col("days_instalment")) / F.lit(float(days))
    if mode == "floor":
        return F.floor(months).cast("int")
    return F.bround(months, 0).cast("int")


def bucket_counts(payments: DataFrame, *keys: Column | str, days: int = BUCKET_DAYS,
                  lo: int = FIRST_BUCKET, hi: int = LAST_BUCKET, mode: str = "half_even") -> DataFrame:
    """Payments and late payments per bucket (and optional extra keys), unrounded."""
    return (payment_horizon(payments, days, lo, hi, mode)
            .groupBy(*keys, month_bucket(days, mode).alias("month_bucket"))
            .agg(F.count(F.lit(1)).alias("total_payments"),
                 F.count_if(late_flag()).alias("late_payments")))


def with_late_rate(counts: DataFrame) -> DataFrame:
    """Add ``late_rate_pct`` = late share in percent to 2 places."""
    return counts.withColumn(
        "late_rate_pct",
        rnd(F.try_divide(F.col("late_payments").cast("double") * F.lit(100.0),
                         F.col("total_payments").cast("double")), 2))


def payment_trend(payments: DataFrame, days: int = BUCKET_DAYS, lo: int = FIRST_BUCKET,
                  hi: int = LAST_BUCKET, mode: str = "half_even") -> DataFrame:
    """Payments, late payments and late % per month bucket, by bucket."""
    return (with_late_rate(bucket_counts(payments, days=days, lo=lo, hi=hi, mode=mode))
            .select("month_bucket", "total_payments", "late_payments", "late_rate_pct")
            .orderBy("month_bucket"))


def trend_by_attribute(payments: DataFrame, attributes: DataFrame, attribute: str,
                       days: int = BUCKET_DAYS) -> DataFrame:
    """Trend per value of an applicant attribute; payments of unknown applicants get NULL.

    ``attributes`` has one row per applicant with columns ``sk_id_curr`` and
    ``attribute``.  Payments are first reduced to (applicant, bucket), the
    reduced rows take the attribute by a left join, and a second aggregate
    sums them per (attribute, bucket).
    """
    per_applicant = bucket_counts(payments, F.col(KEY).cast("bigint").alias(KEY), days=days)
    attrs = attributes.select(F.col(KEY).cast("bigint").alias(KEY), F.col(attribute))
    joined = per_applicant.join(attrs, KEY, "left")
    summed = (joined.groupBy(attribute, "month_bucket")
              .agg(F.sum("total_payments").cast("bigint").alias("total_payments"),
                   F.sum("late_payments").cast("bigint").alias("late_payments")))
    return (with_late_rate(summed)
            .select(attribute, "month_bucket", "total_payments", "late_payments", "late_rate_pct")
            .orderBy(F.col(attribute).asc_nulls_first(), "month_bucket"))


def payment_trend_by_segment(payments: DataFrame, applications: DataFrame) -> DataFrame:
    """Trend per income type and bucket; the types are compared exactly."""
    attrs = applications.select(F.col("sk_id_curr").alias(KEY), F.col("name_income_type").alias("income_type"))
    return trend_by_attribute(payments, attrs, "income_type")


def payment_trend_by_risk_tier(payments: DataFrame, profile: DataFrame) -> DataFrame:
    """Trend per risk tier of the profile and bucket."""
    attrs = profile.select(F.col("customer_id").alias(KEY), "risk_tier")
    return trend_by_attribute(payments, attrs, "risk_tier")


def rolling_average(trend: DataFrame, metric: str, width: int, order: str = "month_bucket") -> Column:
    """Mean of ``metric`` over the rows whose ``order`` lies in [current, current + width - 1].

    Meant for aggregated series (one row per bucket), where the
    unpartitioned window runs over a few dozen rows; missing buckets are
    skipped, not counted as zero.
    """
    w = Window.orderBy(order).rangeBetween(0, width - 1)
    return F.avg(metric).over(w)


def rolling_late_rate(trend: DataFrame, width: int = 3) -> DataFrame:
    """Mean late % over the current bucket and the ``width - 1`` older ones that exist."""
    return (trend.select("month_bucket", "late_rate_pct",
                         rnd(rolling_average(trend, "late_rate_pct", width), 2).alias("rolling_late_rate_pct"))
            .orderBy("month_bucket"))


# Reference SQL (DuckDB over the raw tables) for the trends.
_QUALIFYING = """
  FROM installment_payments
  WHERE DAYS_INSTALMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL
    AND abs(DAYS_INSTALMENT) / 30 BETWEEN 1 AND 60"""

PAYMENT_TREND_SQL = f"""
SELECT round_even(abs(DAYS_INSTALMENT) / 30, 0)::INTEGER AS month_bucket, count(*)::BIGINT AS total_payments,
       count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT)::BIGINT AS late_payments,
       {PCT('count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT)', 'count(*)')} AS late_rate_pct
{_QUALIFYING}
GROUP BY 1"""

PAYMENT_TREND_BY_SEGMENT_SQL = f"""
WITH p AS (SELECT SK_ID_CURR, round_even(abs(DAYS_INSTALMENT) / 30, 0)::INTEGER AS month_bucket,
                  (DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS late {_QUALIFYING})
SELECT a.NAME_INCOME_TYPE AS income_type, month_bucket, count(*)::BIGINT AS total_payments,
       count(*) FILTER (WHERE late)::BIGINT AS late_payments,
       {PCT('count(*) FILTER (WHERE late)', 'count(*)')} AS late_rate_pct
FROM p LEFT JOIN loan_applications a ON p.SK_ID_CURR = a.SK_ID_CURR
GROUP BY 1, 2"""

PAYMENT_TREND_BY_RISK_TIER_SQL = f"""
WITH profile AS ({RISK_SUMMARY_SQL}),
p AS (SELECT SK_ID_CURR, round_even(abs(DAYS_INSTALMENT) / 30, 0)::INTEGER AS month_bucket,
             (DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS late {_QUALIFYING})
SELECT f.risk_tier, month_bucket, count(*)::BIGINT AS total_payments,
       count(*) FILTER (WHERE late)::BIGINT AS late_payments,
       {PCT('count(*) FILTER (WHERE late)', 'count(*)')} AS late_rate_pct
FROM p LEFT JOIN profile f ON p.SK_ID_CURR = f.customer_id
GROUP BY 1, 2"""

ROLLING_LATE_RATE_SQL = f"""
WITH t AS ({PAYMENT_TREND_SQL})
SELECT month_bucket, late_rate_pct,
       {R('avg(late_rate_pct) OVER (ORDER BY month_bucket RANGE BETWEEN CURRENT ROW AND 2 FOLLOWING)', 2)}
         AS rolling_late_rate_pct
FROM t"""


# Lateness bands of a paid installment, in days after the due day: (label, lowest, highest).
LATENESS_BANDS = (("late_1_30", 1, 30), ("late_31_60", 31, 60), ("late_61_90", 61, 90))


def late_payment_severity(payments: DataFrame, days: int = BUCKET_DAYS) -> DataFrame:
    """Per due bucket, payments split by how many days after the due day they were paid.

    Shows whether lateness deepens in older buckets: on time (on or before
    the due day), 1-30, 31-60, 61-90 and over 90 days late, and the share
    paid more than 60 days late.  One aggregate over the qualifying rows.
    """
    late_by = F.col("days_entry_payment") - F.col("days_instalment")
    aggs = [F.count(F.lit(1)).alias("total_payments"), F.count_if(late_by <= 0).alias("on_time")]
    aggs += [F.count_if(late_by.between(lo, hi)).alias(name) for name, lo, hi in LATENESS_BANDS]
    aggs += [F.count_if(late_by > LATENESS_BANDS[-1][2]).alias("late_over_90"),
             F.count_if(late_by > 60).alias("_severe")]
    g = payment_horizon(payments, days).groupBy(month_bucket(days).alias("month_bucket")).agg(*aggs)
    return (g.select("month_bucket", "total_payments", "on_time", *[b[0] for b in LATENESS_BANDS], "late_over_90",
                     rnd(F.try_divide(F.col("_severe").cast("double") * F.lit(100.0),
                                      F.col("total_payments").cast("double")), 2).alias("severe_late_pct"))
            .orderBy("month_bucket"))


LATE_PAYMENT_SEVERITY_SQL = f"""
WITH p AS (SELECT round_even(abs(DAYS_INSTALMENT) / 30, 0)::INTEGER AS month_bucket,
                  DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS late_by {_QUALIFYING})
SELECT month_bucket, count(*)::BIGINT AS total_payments, count(*) FILTER (WHERE late_by <= 0)::BIGINT AS on_time,
       count(*) FILTER (WHERE late_by BETWEEN 1 AND 30)::BIGINT AS late_1_30,
       count(*) FILTER (WHERE late_by BETWEEN 31 AND 60)::BIGINT AS late_31_60,
       count(*) FILTER (WHERE late_by BETWEEN 61 AND 90)::BIGINT AS late_61_90,
       count(*) FILTER (WHERE late_by > 90)::BIGINT AS late_over_90,
       {PCT('count(*) FILTER (WHERE late_by > 60)', 'count(*)')} AS severe_late_pct
FROM p GROUP BY 1"""
