"""Scorecards over the risk profile: a weighted risk score and the five Cs of credit.

The factor definitions and weights are this project's chosen defaults, not
calibrated formulas; higher scores mean more risk.  ``clamp01`` turns NULL
into 0 before limiting a factor to [0, 1].

Accuracy figures for many cutoffs, stress levels or bands are computed as
conditional counts in a single aggregate over the applicants (then turned
into rows), so the applicants are never multiplied by a grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import clamp01, pct, rnd, rnd_sql
from riskloom.functions.sqltext import PCT, R
from riskloom.operators.profile import RISK_SUMMARY_SQL

# Weighted risk score: factor name and default weight (weights sum to 100).
SCORE_FACTORS = (
    ("late_rate", 30.0),
    ("debt_to_income", 25.0),
    ("days_overdue", 20.0),
    ("refusals", 15.0),
    ("employment", 10.0),
)
FIVE_CS = ("character", "capacity", "capital", "collateral", "conditions")
DEFAULT_CUTOFF = 50.0


def score_factors() -> dict[str, Column]:
    """The five clamped factors of the weighted risk score, each in [0, 1]."""
    return {
        "late_rate": clamp01(F.col("late_payment_rate_pct") / 100),
        "debt_to_income": clamp01(F.col("debt_to_income_ratio") / 10),
        "days_overdue": clamp01(F.col("avg_days_overdue") / 60),
        "refusals": clamp01(F.col("num_refusals") / 5),
        "employment": clamp01(1 - F.col("years_employed") / 10),
    }


def weighted_score(weights: Sequence[tuple[str, float]] = SCORE_FACTORS) -> Column:
    """Unrounded weighted sum of the clamped factors."""
    f = score_factors()
    total = None
    for name, weight in weights:
        term = F.lit(float(weight)) * f[name]
        total = term if total is None else total + term
    return total


def weighted_risk_score(profile: DataFrame, weights: Sequence[tuple[str, float]] = SCORE_FACTORS) -> DataFrame:
    """Risk score 0-100 per applicant, to 2 places."""
    return profile.select("customer_id", rnd(weighted_score(weights), 2).alias("risk_score"))


def _clamp_sql(x: str) -> str:
    return f"least(greatest(coalesce(CAST(({x}) AS DOUBLE), 0D), 0D), 1D)"


def five_c_scores(profile: DataFrame) -> DataFrame:
    """Unrounded five-C scores (each 0-20) and their total, with label and tier kept.

    Capital compares bureau exposure with five years of income; a zero or
    unknown income gives 0.  Collateral is a proxy: no collateral column
    exists, so active bureau credits stand in for pledged security.
    """
    scored = profile.selectExpr(
        "customer_id", "defaulted", "risk_tier",
        f"10 * {_clamp_sql('late_payment_rate_pct / 100')} + 10 * {_clamp_sql('num_refusals / 5')} AS character",
        f"20 * {_clamp_sql('debt_to_income_ratio / 5')} AS capacity",
        f"20 * {_clamp_sql('try_divide(CAST(total_bureau_exposure AS DOUBLE), 5D * annual_income)')} AS capital",
        f"20 * {_clamp_sql('active_credits / 5')} AS collateral",
        f"20 * {_clamp_sql('1 - years_employed / 10')} AS conditions")
    return scored.selectExpr("*", "character + capacity + capital + collateral + conditions AS total_score")


def five_c_scorecard(profile: DataFrame) -> DataFrame:
    """Character, Capacity, Capital, Collateral, Conditions and total per applicant, to 2 places."""
    s = five_c_scores(profile)
    return s.select("customer_id", *[rnd(c, 2).alias(c) for c in (*FIVE_CS, "total_score")])


def five_c_profile(scores: DataFrame) -> DataFrame:
    """Mean of each C and the dominant C, for the whole portfolio ('All') and per risk tier."""
    g = (scores.rollup("risk_tier")
         .agg(F.grouping("risk_tier").alias("_all"), F.count(F.lit(1)).alias("customers"),
              *[F.avg(c).alias(f"_m_{c}") for c in FIVE_CS]))
    best = F.greatest(*[F.col(f"_m_{c}") for c in FIVE_CS])
    dominant = None
    for c in FIVE_CS:
        # Earlier names win ties because the chain tests them first.
        hit = F.col(f"_m_{c}") == best
        dominant = F.when(hit, F.lit(c.capitalize())) if dominant is None else dominant.when(hit, F.lit(c.capitalize()))
    scope = F.when(F.col("_all") == 1, F.lit("All")).otherwise(F.col("risk_tier"))
    return (g.select(scope.alias("scope"), "customers", *[rnd(f"_m_{c}", 2).alias(f"avg_{c}") for c in FIVE_CS],
                     dominant.alias("dominant_factor"))
            .orderBy("scope"))


def _confusion_rows(scores: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    # Written as SQL text: one expression per count keeps plan construction cheap for many cutoffs.
    aggs = []
    for i, c in enumerate(cutoffs):
        hit, miss = f"total_score >= {float(c)}D", f"NOT (total_score >= {float(c)}D)"
        aggs += [f"count_if({hit} AND defaulted = 1) AS tp_{i}",
                 f"count_if({hit} AND NOT (defaulted = 1)) AS fp_{i}",
                 f"count_if({miss} AND NOT (defaulted = 1)) AS tn_{i}",
                 f"count_if({miss} AND defaulted = 1) AS fn_{i}"]
    wide = scores.selectExpr(*aggs)
    entries = ", ".join(f"{float(c)}D, tp_{i}, fp_{i}, tn_{i}, fn_{i}" for i, c in enumerate(cutoffs))
    long = wide.selectExpr(f"stack({len(cutoffs)}, {entries}) AS (cutoff, tp, fp, tn, fn)")
    return long.selectExpr(
        "CAST(cutoff AS double) AS cutoff", *[f"CAST({c} AS bigint) AS {c}" for c in ("tp", "fp", "tn", "fn")],
        f"{rnd_sql('try_divide(CAST(tp + tn AS DOUBLE), CAST(tp + fp + tn + fn AS DOUBLE))', 4)} AS accuracy",
        f"{rnd_sql('try_divide(CAST(tp AS DOUBLE), CAST(tp + fp AS DOUBLE))', 4)} AS precision",
        f"{rnd_sql('try_divide(CAST(tp AS DOUBLE), CAST(tp + fn AS DOUBLE))', 4)} AS recall")


def scorecard_accuracy(scores: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Confusion matrix, accuracy, precision and recall of 'total >= cutoff' against defaults."""
    return _confusion_rows(scores, [cutoff]).drop("cutoff")


SWEEP_CUTOFFS = tuple(float(c) for c in range(0, 101, 5))


def scorecard_cutoff_sweep(scores: DataFrame, cutoffs: Sequence[float] = SWEEP_CUTOFFS) -> DataFrame:
    """Accuracy figures at every cutoff, from one aggregate over the applicants."""
    return _confusion_rows(scores, cutoffs).orderBy("cutoff")


def score_band_default_rates(profile: DataFrame, width: int = 10,
                             weights: Sequence[tuple[str, float]] = SCORE_FACTORS) -> DataFrame:
    """Applicants, defaults, default % and mean score per band of the rounded weighted score."""
    score = rnd(weighted_score(weights), 2)
    top = 100 - width
    banded = profile.select("defaulted", score.alias("risk_score")).withColumn(
        "band", F.least((F.floor(F.col("risk_score") / width) * width).cast("int"), F.lit(top)))
    return (banded.groupBy("band")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("defaulted").cast("bigint").alias("defaults"),
                 F.avg("risk_score").alias("_avg"))
            .select("band", "customers", "defaults", pct("defaults", "customers").alias("default_pct"),
                    rnd("_avg", 2).alias("avg_score"))
            .orderBy("band"))


def _auc(scored: DataFrame, score_col: str) -> float:
    """Exact area under the ROC curve of ``score_col`` against ``defaulted``; tied scores count half."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="_label",
                                              metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored)


def scorecard_weight_fit(profile: DataFrame, reg: float = 1e-4) -> DataFrame:
    """Fit non-negative weights of the five score factors to observed defaults, scaled to sum to 100.

    A logistic regression with coefficients bounded below by 0 is fitted over
    all applicants by Spark ML; its coefficients, rescaled, are the candidate
    weights.  Both the candidate and the default weights are scored by exact
    ROC AUC and the better set is returned, so the result never ranks
    defaulters worse than the defaults do.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.linalg import Matrices

    names = [n for n, _ in SCORE_FACTORS]
    factors = score_factors()
    data = profile.select(F.col("defaulted").cast("double").alias("_label"),
                          *[factors[n].alias(n) for n in names])
    data = VectorAssembler(inputCols=names, outputCol="_features").transform(data)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg, elasticNetParam=0.0,
                            maxIter=100, standardization=True,
                            lowerBoundsOnCoefficients=Matrices.dense(1, len(names), [0.0] * len(names)))
    coef = [max(0.0, float(c)) for c in lr.fit(data).coefficients]
    default = [w for _, w in SCORE_FACTORS]
    fitted = [100.0 * c / sum(coef) for c in coef] if sum(coef) > 0 else default

    def score_with(ws):
        expr = None
        for n, w in zip(names, ws):
            term = F.lit(w) * F.col(n)
            expr = term if expr is None else expr + term
        return data.select("_label", expr.cast("double").alias("_score"))

    best = fitted if _auc(score_with(fitted), "_score") >= _auc(score_with(default), "_score") else default
    spark = profile.sparkSession
    return spark.createDataFrame([(n, float(w)) for n, w in zip(names, best)], "factor string, weight double")


# Reference SQL (DuckDB over the raw tables) for the scorecards.
def _c(x: str) -> str:
    return f"least(greatest(coalesce(({x})::DOUBLE, 0), 0), 1)"


_SCORES = f"""
, s AS (
  SELECT customer_id, defaulted, risk_tier,
         10 * {_c('late_payment_rate_pct / 100')} + 10 * {_c('num_refusals / 5')} AS character,
         20 * {_c('debt_to_income_ratio / 5')} AS capacity,
         20 * {_c('total_bureau_exposure / NULLIF(5 * annual_income, 0)')} AS capital,
         20 * {_c('active_credits / 5')} AS collateral,
         20 * {_c('1 - years_employed / 10')} AS conditions,
         30 * {_c('late_payment_rate_pct / 100')} + 25 * {_c('debt_to_income_ratio / 10')}
           + 20 * {_c('avg_days_overdue / 60')} + 15 * {_c('num_refusals / 5')}
           + 10 * {_c('1 - years_employed / 10')} AS weighted
  FROM profile),
t AS (SELECT *, character + capacity + capital + collateral + conditions AS total FROM s)"""


def scores_sql(select: str) -> str:
    """Reference SQL over the profile with the five-C and weighted scores as table ``t``."""
    return f"WITH profile AS ({RISK_SUMMARY_SQL}){_SCORES}\n{select}"


WEIGHTED_RISK_SCORE_SQL = scores_sql(f"SELECT customer_id, {R('weighted', 2)} AS risk_score FROM t")

FIVE_C_SCORECARD_SQL = scores_sql(
    "SELECT customer_id, " + ", ".join(f"{R(c, 2)} AS {c}" for c in FIVE_CS) + f", {R('total', 2)} AS total_score FROM t")

FIVE_C_PROFILE_SQL = scores_sql(
    ", g AS (SELECT 'All' AS scope, count(*) AS customers, "
    + ", ".join(f"avg({c}) AS m_{c}" for c in FIVE_CS) + " FROM t UNION ALL SELECT risk_tier, count(*), "
    + ", ".join(f"avg({c})" for c in FIVE_CS) + " FROM t GROUP BY risk_tier)\n"
    "SELECT scope, customers::BIGINT AS customers, " + ", ".join(f"{R('m_' + c, 2)} AS avg_{c}" for c in FIVE_CS)
    + ", CASE " + " ".join(
        f"WHEN m_{c} = greatest({', '.join('m_' + d for d in FIVE_CS)}) THEN '{c.capitalize()}'" for c in FIVE_CS)
    + " END AS dominant_factor FROM g")


def _confusion_sql(cutoff: str) -> str:
    return f"""
SELECT {cutoff}::DOUBLE AS cutoff, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       {R('(tp + tn)::DOUBLE / NULLIF(tp + fp + tn + fn, 0)', 4)} AS accuracy,
       {R('tp::DOUBLE / NULLIF(tp + fp, 0)', 4)} AS precision,
       {R('tp::DOUBLE / NULLIF(tp + fn, 0)', 4)} AS recall
FROM (SELECT c.cutoff,
             count(*) FILTER (WHERE total >= c.cutoff AND defaulted = 1) AS tp,
             count(*) FILTER (WHERE total >= c.cutoff AND defaulted <> 1) AS fp,
             count(*) FILTER (WHERE total < c.cutoff AND defaulted <> 1) AS tn,
             count(*) FILTER (WHERE total < c.cutoff AND defaulted = 1) AS fn
      FROM t, (SELECT {cutoff} AS cutoff) c GROUP BY c.cutoff) x"""


SCORECARD_ACCURACY_SQL = scores_sql(
    "SELECT tp, fp, tn, fn, accuracy, precision, recall FROM (" + _confusion_sql("50.0") + ")")

SCORECARD_CUTOFF_SWEEP_SQL = scores_sql(
    ", cuts AS (SELECT range::DOUBLE AS cutoff FROM range(0, 101, 5))\n"
    + _confusion_sql("c2.cutoff").replace("(SELECT c2.cutoff AS cutoff) c", "cuts c").replace(
        "SELECT c2.cutoff::DOUBLE AS cutoff", "SELECT cutoff::DOUBLE AS cutoff"))

SCORE_BAND_DEFAULT_RATES_SQL = scores_sql(f"""
, b AS (SELECT defaulted, {R('weighted', 2)} AS score FROM t)
SELECT least(floor(score / 10) * 10, 90)::INTEGER AS band, count(*)::BIGINT AS customers,
       sum(defaulted)::BIGINT AS defaults, {PCT('sum(defaulted)', 'count(*)')} AS default_pct,
       {R('avg(score)', 2)} AS avg_score
FROM b GROUP BY 1""")
