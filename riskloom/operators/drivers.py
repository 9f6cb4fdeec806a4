"""How well single attributes of the risk profile tell defaulters from other applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.joins import materialize
from riskloom.functions.numeric import rnd
from riskloom.operators.profile import RISK_SUMMARY_SQL
from riskloom.functions.sqltext import R
from riskloom.operators.ranking import rows_before

NOT_ATTRIBUTES = ("customer_id", "defaulted")


def risk_driver_ranking(profile: DataFrame) -> DataFrame:
    """Every numeric attribute with its AUC against defaults, its strength |2 AUC - 1| and its rank by strength.

    The AUC is the share of pairs of a defaulter and another applicant in which the defaulter has the
    larger value, equal values counting half.  It follows from the ranks of the defaulters' values.  The
    values of all attributes are counted together and ranked over value ranges, so no task sorts a whole
    attribute.  Applicants without a value don't count; without any pair the figures are NULL.
    """
    names = [f.name for f in profile.schema.fields if f.dataType.typeName() != "string" and f.name not in NOT_ATTRIBUTES]
    cells = F.array(*[F.struct(F.lit(n).alias("attribute"), (F.col(n).cast("double") + 0.0).alias("value")) for n in names])
    values = (profile.select("defaulted", F.explode(cells).alias("cell")).select("cell.*", "defaulted")
              .where("value IS NOT NULL").groupBy("attribute", "value")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("defaulted") == 1).alias("bad")))
    values = materialize(values)
    before = rows_before(values, "attribute", "value", weight="rows").withColumnRenamed("attribute", "_attribute").withColumnRenamed("value", "_value")
    # a value's middle rank is the rows before it plus (rows + 1) / 2; twice that stays a whole number
    twice = F.expr("CAST(bad AS DECIMAL(18, 0)) * CAST(2 * _before + rows + 1 AS DECIMAL(19, 0))")
    sums = (values.join(before, (F.col("attribute") == F.col("_attribute")) & (F.col("value") == F.col("_value")))
            .groupBy("attribute").agg(F.sum("rows").alias("customers"), F.sum("bad").alias("bad"), F.sum(twice).alias("twice_ranks")))
    every = profile.sparkSession.createDataFrame([(n,) for n in names], "attribute string")
    pairs = F.expr("CAST(bad AS DOUBLE) * (customers - bad)")
    auc = F.try_divide(F.expr("CAST(twice_ranks - CAST(bad AS DECIMAL(18, 0)) * (bad + 1) AS DOUBLE)") / 2, pairs)
    rated = every.join(sums, "attribute", "left").select("attribute", F.coalesce("customers", F.lit(0)).alias("customers"), auc.alias("_auc"))
    rated = rated.withColumn("strength", rnd(F.abs(2 * F.col("_auc") - 1), 4))
    # one row for each attribute
    place = F.rank().over(Window.orderBy(F.desc_nulls_last("strength")))
    return rated.select("attribute", "customers", rnd("_auc", 4).alias("auc"), "strength",
                        F.when(F.col("strength").isNotNull(), place).cast("int").alias("driver_rank"))


_NUMERIC = ("age_years", "num_children", "years_employed", "loan_amount", "annual_income", "monthly_annuity",
            "debt_to_income_ratio", "num_bureau_credits", "active_credits", "avg_days_overdue", "total_bureau_exposure",
            "num_prev_applications", "num_refusals", "total_installments", "late_payments", "late_payment_rate_pct", "expected_loss")

RISK_DRIVER_RANKING_SQL = f"""
WITH profile AS ({RISK_SUMMARY_SQL}),
cells AS ({" UNION ALL ".join(f"SELECT '{n}' AS attribute, {n}::DOUBLE AS value, defaulted FROM profile" for n in _NUMERIC)}),
valued AS (SELECT attribute, value, count(*) AS rows, count(*) FILTER (WHERE defaulted = 1) AS bad
           FROM cells WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, rows - bad AS good, coalesce(sum(rows - bad) OVER (PARTITION BY attribute ORDER BY value
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS good_below FROM valued),
summed AS (SELECT attribute, sum(rows) AS customers, sum(bad * (good_below + good / 2)) / NULLIF(sum(bad) * sum(good), 0) AS auc
           FROM ranked GROUP BY attribute),
rated AS (SELECT attribute, customers, auc, {R('abs(2 * auc - 1)', 4)} AS strength FROM summed)
SELECT attribute, customers::BIGINT AS customers, {R('auc', 4)} AS auc, strength,
       (CASE WHEN strength IS NOT NULL THEN rank() OVER (ORDER BY strength DESC NULLS LAST) END)::INT AS driver_rank FROM rated"""
