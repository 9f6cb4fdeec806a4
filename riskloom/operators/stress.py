"""Expected-loss model and stress scenarios.

PD is the observed default rate of the applicant's income segment, LGD a
fixed 45 % and EAD the applicant's rounded loan.  All products are exact
decimals, so the portfolio total of the model equals the unstressed cell of
the grid to the unit.

The grid neither joins the applicants to their PD nor multiplies them by 25
scenarios: exposure is first summed per income segment, these few rows get
their PD, and the 25 cells are then 25 sums of one aggregate, turned into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.joins import join_dimension
from riskloom.functions.numeric import rnd, round_decimal
from riskloom.functions.sqltext import R
from riskloom.operators.profile import RISK_SUMMARY_SQL
from riskloom.operators.scoring import DEFAULT_CUTOFF, FIVE_CS, scores_sql

DEFAULT_LGD = 0.45
# Stress grid: default-rate multipliers and loss-given-default values.
PD_MULTIPLIERS = (0.8, 1.0, 1.2, 1.5, 2.0)
LGD_VALUES = (0.35, 0.40, 0.45, 0.50, 0.55)
# Named corners of the grid: (multiplier, lgd) -> scenario.
SCENARIOS = {(1.0, 0.45): "base", (0.8, 0.35): "best", (2.0, 0.55): "worst"}
# What-if stress levels applied uniformly to every C.
STRESS_LEVELS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)
MAX_C = 20.0


def segment_pd_table(applications: DataFrame, source: str = "name_income_type",
                     name: str = "income_type") -> DataFrame:
    """PD to 4 places of every value of an application column, NULL included, no size threshold."""
    return applications.groupBy(F.col(source).alias(name)).agg(rnd(F.avg("target"), 4).alias("pd"))


def income_type_pd(applications: DataFrame) -> DataFrame:
    """PD to 4 places of every income type."""
    return segment_pd_table(applications)


def expected_loss_model(profile: DataFrame, applications: DataFrame, lgd: float = DEFAULT_LGD,
                        segment: tuple[str, str] = ("income_type", "name_income_type"),
                        ead: str = "loan_amount") -> DataFrame:
    """PD x LGD x EAD per applicant as an exact product.

    PD is the observed default rate of the applicant's segment
    (``segment`` = profile column, application column), joined NULL-safe;
    EAD is the profile column ``ead``.
    """
    name, source = segment
    seg = segment_pd_table(applications, source, name)
    joined = join_dimension(profile.select("customer_id", name, ead), seg, [name], salt_by=F.col("customer_id"))
    product = (F.col("pd").cast("decimal(10,4)") * F.lit(str(lgd)).cast("decimal(6,4)")
               * F.col(ead).cast("decimal(18,0)"))
    return joined.select("customer_id", name, "pd", F.lit(lgd).alias("lgd"),
                         F.col(ead).alias("ead"), product.cast("double").alias("expected_loss"))


def _stressed(exposure: DataFrame, keys: Sequence[str], out: str, multipliers: Sequence[float],
              lgds: Sequence[float]) -> DataFrame:
    """Stressed EL of every grid cell as one conditional sum each, in a single aggregate, then one row per cell."""
    ead = F.col("_ead").cast("decimal(18,0)")
    pd_dec = F.col("pd").cast("decimal(10,4)")
    cells = [(float(m), float(g)) for m in multipliers for g in lgds]
    aggs = []
    for i, (m, g) in enumerate(cells):
        stressed_pd = F.least(pd_dec * F.lit(str(m)).cast("decimal(6,3)"), F.lit(1).cast("decimal(17,7)"))
        # The loss rate has at most 11 decimals (PD 4, multiplier 3, LGD 4), so this cast is exact and
        # keeps rate x exposure within 38 digits without losing scale.
        rate = (stressed_pd * F.lit(str(g)).cast("decimal(5,4)")).cast("decimal(13,11)")
        aggs.append(F.sum(rate * ead).alias(f"_c{i}"))
    wide = exposure.groupBy(*keys).agg(*aggs)
    entries = ", ".join(
        f"{m}D, {g}D, {repr(SCENARIOS[(m, g)]) if (m, g) in SCENARIOS else 'CAST(NULL AS STRING)'}, _c{i}"
        for i, (m, g) in enumerate(cells))
    long = wide.selectExpr(*keys, f"stack({len(cells)}, {entries}) AS (pd_multiplier, lgd, scenario, _loss)")
    return long.withColumn(out, round_decimal("_loss", 0)).drop("_loss")


def _segment_exposure(profile: DataFrame, applications: DataFrame) -> DataFrame:
    """Summed exposure and PD of every income segment, NULL included."""
    exposure = profile.groupBy("income_type").agg(F.sum(F.col("loan_amount").cast("decimal(18,0)")).alias("_ead"))
    rates = segment_pd_table(applications, name="_segment")
    return exposure.join(rates, F.col("income_type").eqNullSafe(F.col("_segment")), "left").drop("_segment")


def stress_grid(profile: DataFrame, applications: DataFrame, pd_multipliers: Sequence[float] = PD_MULTIPLIERS,
                lgds: Sequence[float] = LGD_VALUES) -> DataFrame:
    """Portfolio EL over the grid of PD multipliers and LGDs, with base, best and worst named."""
    s = _stressed(_segment_exposure(profile, applications), [], "portfolio_expected_loss", pd_multipliers, lgds)
    return (s.select("pd_multiplier", "lgd", "portfolio_expected_loss", "scenario")
            .orderBy("pd_multiplier", "lgd"))


def stress_grid_by_segment(profile: DataFrame, applications: DataFrame,
                           pd_multipliers: Sequence[float] = PD_MULTIPLIERS,
                           lgds: Sequence[float] = LGD_VALUES) -> DataFrame:
    """Stressed EL per income segment over the same grid."""
    s = _stressed(_segment_exposure(profile, applications), ["income_type"], "segment_expected_loss",
                  pd_multipliers, lgds)
    return (s.select("income_type", "pd_multiplier", "lgd", "segment_expected_loss")
            .orderBy(F.col("income_type").asc_nulls_first(), "pd_multiplier", "lgd"))


def what_if_stress(scores: DataFrame, levels: Sequence[float] = STRESS_LEVELS,
                   cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Mean five-C total and customers at or above the cutoff when every C is raised by ``s``.

    Every level is a pair of aggregates in the same pass over the applicants.
    """
    aggs = []
    for i, s in enumerate(levels):
        total = " + ".join(f"least({c} * {1.0 + s}D, {MAX_C}D)" for c in FIVE_CS)
        aggs += [f"avg({total}) AS avg_{i}", f"count_if(({total}) >= {float(cutoff)}D) AS n_{i}"]
    wide = scores.selectExpr(*aggs)
    entries = ", ".join(f"{float(s)}D, avg_{i}, n_{i}" for i, s in enumerate(levels))
    long = wide.selectExpr(f"stack({len(levels)}, {entries}) AS (stress_level, avg_total, n)")
    return (long.select(F.col("stress_level").cast("double").alias("stress_level"),
                        rnd("avg_total", 2).alias("avg_total_score"),
                        F.col("n").cast("bigint").alias("customers_at_or_above_cutoff"))
            .orderBy("stress_level"))


# Reference SQL (DuckDB over the raw tables) for the model and the grids.
_MODEL = f"""
WITH profile AS ({RISK_SUMMARY_SQL}),
seg AS (SELECT NAME_INCOME_TYPE AS income_type, {R('avg(TARGET)', 4)} AS pd
        FROM loan_applications GROUP BY NAME_INCOME_TYPE),
model AS (SELECT p.customer_id, p.income_type, s.pd, 0.45 AS lgd, p.loan_amount AS ead,
                 s.pd::DECIMAL(10,4) * 0.45::DECIMAL(6,4) * p.loan_amount::DECIMAL(18,0) AS el
          FROM profile p LEFT JOIN seg s ON p.income_type IS NOT DISTINCT FROM s.income_type),
grid AS (SELECT m::DOUBLE AS pd_multiplier, g::DOUBLE AS lgd
         FROM (VALUES {', '.join(f'({m})' for m in PD_MULTIPLIERS)}) a(m),
              (VALUES {', '.join(f'({g})' for g in LGD_VALUES)}) b(g))"""

EXPECTED_LOSS_MODEL_SQL = _MODEL + """
SELECT customer_id, income_type, pd, lgd::DOUBLE AS lgd, ead, el::DOUBLE AS expected_loss FROM model"""

_STRESSED = """least(model.pd::DECIMAL(10,4) * grid.pd_multiplier::DECIMAL(3,1), 1)
  * grid.lgd::DECIMAL(3,2) * model.ead::DECIMAL(18,0)"""

STRESS_GRID_SQL = _MODEL + f"""
SELECT grid.pd_multiplier, grid.lgd, round(sum({_STRESSED}), 0)::DOUBLE AS portfolio_expected_loss,
       CASE WHEN grid.pd_multiplier = 1.0 AND grid.lgd = 0.45 THEN 'base'
            WHEN grid.pd_multiplier = 0.8 AND grid.lgd = 0.35 THEN 'best'
            WHEN grid.pd_multiplier = 2.0 AND grid.lgd = 0.55 THEN 'worst' END AS scenario
FROM model, grid GROUP BY grid.pd_multiplier, grid.lgd"""

STRESS_GRID_BY_SEGMENT_SQL = _MODEL + f"""
SELECT model.income_type, grid.pd_multiplier, grid.lgd,
       round(sum({_STRESSED}), 0)::DOUBLE AS segment_expected_loss
FROM model, grid GROUP BY model.income_type, grid.pd_multiplier, grid.lgd"""

WHAT_IF_STRESS_SQL = scores_sql(f"""
, lv AS (SELECT unnest([{', '.join(str(s) for s in STRESS_LEVELS)}])::DOUBLE AS s),
x AS (SELECT lv.s, {' + '.join(f'least({c} * (1 + lv.s), 20)' for c in FIVE_CS)} AS total FROM t, lv)
SELECT s AS stress_level, {R('avg(total)', 2)} AS avg_total_score,
       count(*) FILTER (WHERE total >= 50)::BIGINT AS customers_at_or_above_cutoff
FROM x GROUP BY s""")
