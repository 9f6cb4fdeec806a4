"""What repayment records and earlier applications say about the past: histories as of a day, and losses after default."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import rnd, safe_div
from riskloom.functions.sqltext import R
from riskloom.operators.features import REFUSED_STATUS

_COUNTS = ("earlier_applications", "earlier_refusals", "earlier_credits", "earlier_payments", "earlier_late_payments")


def history_at_decision(bureau: DataFrame, prior: DataFrame, payments: DataFrame) -> DataFrame:
    """For every earlier application, how much of the applicant's history lay before the day it was decided.

    History is counted per applicant and day first, then added up over the days, so an applicant
    with very many payments is no more than its days.  Applications without a decision day have no counts.
    """
    refused = (F.col("name_contract_status") == REFUSED_STATUS).cast("int")
    applications = prior.select("sk_id_prev", "sk_id_curr", "days_decision", refused.alias("refused")).dropDuplicates(["sk_id_prev"])

    def events(rows: DataFrame, day: str, **counts: Column) -> DataFrame:
        return rows.where(F.col(day).isNotNull()).select(
            F.col("sk_id_curr").alias("who"), F.col(day).cast("double").alias("day"),
            *[counts.get(c, F.lit(None)).cast("bigint").alias(c) for c in _COUNTS])

    one = F.lit(1)
    late = F.coalesce((F.col("days_entry_payment") > F.col("days_instalment")).cast("int"), F.lit(0))
    daily = reduce(DataFrame.unionByName, [
        events(applications, "days_decision", earlier_applications=one),
        events(prior, "days_decision", earlier_refusals=F.coalesce(refused, F.lit(0))),
        events(bureau, "days_credit", earlier_credits=one),
        events(payments.where("days_instalment IS NOT NULL"), "days_entry_payment", earlier_payments=one, earlier_late_payments=late),
    ]).groupBy("who", "day").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    before = Window.partitionBy("who").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # only days with a decision are looked up; on all others no refusals were counted, not even 0
    upto = daily.select("who", "day", F.col("earlier_refusals").isNotNull().alias("decided"),
                        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in _COUNTS]).where("decided")
    found = applications.join(upto, (F.col("sk_id_curr") == F.col("who")) & (F.col("days_decision").cast("double") == F.col("day")), "left")
    return found.select("sk_id_prev", "sk_id_curr", F.col("days_decision").cast("bigint").alias("decision_day"), "refused", *_COUNTS)


# A row that is unpaid for so many days puts its credit in default, and recovery is watched for at least a year.
DEFAULT_DAYS = 90
RECOVERY_DAYS = 365
_MONEY = "decimal(28,6)"


def observed_loss_given_default(applications: DataFrame, payments: DataFrame) -> DataFrame:
    """Exposure at default and what was never recovered, per income segment, from the repayment records of defaulted credits."""
    rows = payments.where("days_instalment IS NOT NULL").dropDuplicates()
    credit = ["sk_id_curr", "sk_id_prev"]
    day = F.col("days_instalment") + DEFAULT_DAYS
    unpaid = rows.where(F.col("days_entry_payment").isNull() | (F.col("days_entry_payment") > day))
    defaults = unpaid.groupBy(*credit).agg(F.min(day).alias("default_day")).where(F.col("default_day") <= -RECOVERY_DAYS)
    amount = F.coalesce("amt_payment", F.lit(0.0)).cast(_MONEY)

    def gap(paid: str) -> Column:
        return F.greatest(rnd(F.col("due") - F.coalesce(paid, F.lit(0)), 2), F.lit(0.0)).cast(_MONEY)

    installments = rows.join(defaults, credit).groupBy(*credit, "num_instalment_number", "days_instalment").agg(
        F.max(F.coalesce("amt_instalment", F.lit(0.0)).cast(_MONEY)).alias("due"),
        F.sum(F.when(F.col("days_entry_payment") <= F.col("default_day"), amount)).alias("by_default"),
        F.sum(F.when(F.col("days_entry_payment").isNotNull(), amount)).alias("in_all"))
    credits = installments.groupBy(*credit).agg(F.sum(gap("by_default")).alias("exposure"), F.sum(gap("in_all")).alias("unrecovered"))
    segments = applications.select("sk_id_curr", F.col("name_income_type").alias("income_segment"))
    return credits.join(segments, "sk_id_curr", "left").groupBy("income_segment").agg(
        F.count(F.lit(1)).alias("defaulted_credits"), F.sum("exposure").cast("double").alias("exposure"),
        F.sum("unrecovered").cast("double").alias("unrecovered")).withColumn("observed_lgd", safe_div("unrecovered", "exposure"))


def _before(table: str, count: str, day: str, where: str = "true") -> str:
    return f"(SELECT {count} FROM {table} h WHERE h.SK_ID_CURR = p.SK_ID_CURR AND h.{day} < p.DAYS_DECISION AND {where})"


_PAID = "h.DAYS_INSTALMENT IS NOT NULL"
_FIGURES = (_before("prior_applications", "count(DISTINCT h.SK_ID_PREV)", "DAYS_DECISION"),
            _before("prior_applications", "count(*)", "DAYS_DECISION", "h.NAME_CONTRACT_STATUS = 'Refused'"),
            _before("bureau_credits", "count(*)", "DAYS_CREDIT"), _before("installment_payments", "count(*)", "DAYS_ENTRY_PAYMENT", _PAID),
            _before("installment_payments", "count(*)", "DAYS_ENTRY_PAYMENT", "h.DAYS_ENTRY_PAYMENT > h.DAYS_INSTALMENT"))
HISTORY_AT_DECISION_SQL = f"""
SELECT SK_ID_PREV AS sk_id_prev, SK_ID_CURR AS sk_id_curr, DAYS_DECISION AS decision_day, (NAME_CONTRACT_STATUS = 'Refused')::INT AS refused,
       {', '.join(f'CASE WHEN DAYS_DECISION IS NOT NULL THEN {x} END AS {c}' for x, c in zip(_FIGURES, _COUNTS, strict=True))}
FROM (SELECT DISTINCT ON (SK_ID_PREV) * FROM prior_applications) p"""

OBSERVED_LOSS_GIVEN_DEFAULT_SQL = f"""
WITH parts AS (SELECT DISTINCT * FROM installment_payments WHERE DAYS_INSTALMENT IS NOT NULL),
defaults AS (SELECT SK_ID_CURR, SK_ID_PREV, min(DAYS_INSTALMENT + 90) AS d FROM parts
             WHERE DAYS_ENTRY_PAYMENT IS NULL OR DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT + 90 GROUP BY ALL HAVING d <= -365),
installments AS (
  SELECT SK_ID_CURR, SK_ID_PREV, max(coalesce(AMT_INSTALMENT, 0)) AS due,
         coalesce(sum(AMT_PAYMENT) FILTER (WHERE DAYS_ENTRY_PAYMENT <= d), 0) AS early,
         coalesce(sum(AMT_PAYMENT) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NOT NULL), 0) AS paid
  FROM parts JOIN defaults USING (SK_ID_CURR, SK_ID_PREV) GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT),
credits AS (SELECT SK_ID_CURR, SK_ID_PREV, sum(greatest({R('due - early', 2)}, 0)) AS exposure,
                   sum(greatest({R('due - paid', 2)}, 0)) AS unrecovered FROM installments GROUP BY ALL)
SELECT NAME_INCOME_TYPE AS income_segment, count(*)::BIGINT AS defaulted_credits, sum(exposure)::DOUBLE AS exposure,
       sum(unrecovered)::DOUBLE AS unrecovered, sum(unrecovered) / NULLIF(sum(exposure), 0) AS observed_lgd
FROM credits LEFT JOIN loan_applications USING (SK_ID_CURR) GROUP BY 1"""
