"""A probability of default for every applicant, learned from the outcomes of others.

Applicants are dealt into folds by their key, and each fold is scored by a logistic regression that saw the
labels of the other folds only.  So a score never rests on the applicant's own outcome and can be compared with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.joins import materialize
from riskloom.operators.profile import EMPLOYMENT_PLACEHOLDER

FOLDS = 5
# Weight of the penalty on large coefficients, which keeps small portfolios from learning noise.
PENALTY = 0.002
MAX_STEPS = 50

# Amounts, counts and days spread over several orders of magnitude; the model sees their logarithms.
_AMOUNTS = ("loan_amount", "annual_income", "monthly_annuity", "total_bureau_exposure", "avg_days_overdue")
_NUMBERS = ("age_years", "years_employed", "num_children", "debt_to_income_ratio", "num_bureau_credits", "active_credits",
            "num_prev_applications", "num_refusals", "late_payments", "total_installments", "late_payment_rate_pct",
            "ext_source_2", "region_rating_client")
_TEXTS = {"gender": ("F", "M"), "loan_type": ("Cash loans",), "flag_own_car": ("Y",),
          "income_type": ("Working", "Commercial associate", "Pensioner", "State servant"),
          "education": ("Lower secondary", "Secondary / secondary special", "Incomplete higher", "Higher education"),
          "family_status": ("Married", "Single / not married", "Civil marriage", "Separated", "Widow")}
# Where the typical value lies; unknown values take it, and a flag tells the model that they were unknown.
_TYPICAL = {"ext_source_2": 0.5, "age_years": 40.0}


def _features() -> list[Column]:
    numbers = {**{c: F.signum(c) * F.log1p(F.abs(F.col(c))) for c in _AMOUNTS}, **{c: F.col(c).cast("double") for c in _NUMBERS}}
    known = [F.coalesce(F.nanvl(value, F.lit(None)), F.lit(_TYPICAL.get(name, 0.0))).alias(f"_{name}") for name, value in numbers.items()]
    unknown = [F.col(c).isNull().cast("double").alias(f"_no_{c}") for c in ("ext_source_2", "monthly_annuity", "late_payment_rate_pct")]
    texts = [F.coalesce((F.col(c) == v).cast("double"), F.lit(0.0)).alias(f"_{c}_{i}") for c, some in _TEXTS.items() for i, v in enumerate(some)]
    jobless = F.coalesce((F.col("days_employed") == EMPLOYMENT_PLACEHOLDER).cast("double"), F.lit(0.0)).alias("_jobless")
    return [*known, *unknown, *texts, jobless, (F.coalesce("ext_source_2", F.lit(0.5)) ** 2).alias("_ext_square")]


def default_probability_model(profile: DataFrame, applications: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``customer_id``, ``fold`` (the key modulo ``folds``) and ``pd``, the estimated probability of default.

    ``profile`` is the risk profile; a few attributes that it lacks come from ``applications``.  Neither label is ever an input of a score.
    When the other folds hold defaulters only, or none, ``pd`` is their share of defaults, and 0.5 if they are empty.
    """
    more = applications.select(F.col("sk_id_curr").cast("bigint").alias("customer_id"), F.col("target").cast("double").alias("label"),
                               "ext_source_2", "region_rating_client", "flag_own_car", "days_employed")
    fold = F.pmod("customer_id", F.lit(folds)).cast("int").alias("fold")
    rows = profile.drop("defaulted").join(more, "customer_id").select("customer_id", fold, "label", *_features())
    inputs = [c for c in rows.columns if c not in ("customer_id", "fold", "label")]
    rows = materialize(VectorAssembler(inputCols=inputs, outputCol="features").transform(rows).select("customer_id", "fold", "label", "features"))
    counts = {r["fold"]: (r["n"], r["bad"]) for r in rows.groupBy("fold").agg(F.count("label").alias("n"), F.sum("label").alias("bad")).collect()}
    scored = []
    for held in range(folds):
        n, bad = (sum(c[i] for f, c in counts.items() if f != held) for i in (0, 1))
        own = rows.where(F.col("fold") == held)
        if 0 < bad < n:
            learner = LogisticRegression(regParam=PENALTY, maxIter=MAX_STEPS, tol=1e-6)
            model = learner.fit(rows.where(F.col("fold") != held))
            own = model.transform(own).withColumn("pd", vector_to_array("probability")[1])
        else:
            own = own.withColumn("pd", F.lit(bad / n if n else 0.5))
        scored.append(own.select("customer_id", "fold", "pd"))
    return reduce(DataFrame.unionByName, scored)
