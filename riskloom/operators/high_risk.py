"""Segments of applicants that default more than any broader segment explains, and effects net of each other."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.bands import age_group
from riskloom.functions.joins import materialize
from riskloom.functions.numeric import pct, whole_years
from riskloom.functions.sqltext import PCT
from riskloom.operators.profile import RISK_SUMMARY_SQL

ATTRIBUTES = ("gender", "education", "income_type", "family_status", "loan_type", "age_group", "risk_tier")
MOST_CONDITIONS = 3
LEAST_CUSTOMERS = 500


def high_risk_segments(profile: DataFrame, attributes: Sequence[str] = ATTRIBUTES, most: int = MOST_CONDITIONS,
                       least_customers: int = LEAST_CUSTOMERS) -> DataFrame:
    """Segments of up to ``most`` conditions with a higher default rate than the portfolio and every broader segment.

    Only segments with more than ``least_customers`` applicants count; NULL is never a condition.  Applicants are
    first counted per combination of all attributes, so the segments are formed from few rows.  A broader segment is at
    least as large, so all that a segment is compared with are among those kept.
    """
    cells = profile.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.sum("defaulted").alias("bad"))
    sets = [[F.col(a) for a in some] for k in range(most + 1) for some in combinations(attributes, k)]
    sums = cells.groupingSets(sets, *attributes).agg(F.sum("n").alias("customers"), F.sum("bad").cast("bigint").alias("defaults"),
                                                     F.grouping_id().cast("int").alias("free"))
    bits = {a: 1 << len(attributes) - 1 - i for i, a in enumerate(attributes)}  # set in ``free`` where there is no condition
    everyone = (1 << len(attributes)) - 1
    given = [(F.col("free").bitwiseAND(F.lit(b)) != 0) | F.col(a).isNotNull() for a, b in bits.items()]
    kept = sums.where((F.col("free") == everyone) | (F.col("customers") > least_customers))
    for condition in given:
        kept = kept.where(condition)
    kept = materialize(kept)
    broader = F.filter(F.sequence(F.lit(0), F.lit(everyone)),
                       lambda m: (m.bitwiseAND(F.col("free")) == F.col("free")) & (m != F.col("free")))
    pairs = kept.where(F.col("free") != everyone).withColumn("wider", F.explode(broader))
    pairs = pairs.withColumn("key", F.struct("wider", *[F.when(F.col("wider").bitwiseAND(F.lit(b)) == 0, F.col(a)).alias(a) for a, b in bits.items()]))
    wide = kept.select(F.struct(F.col("free").alias("wider"), *attributes).alias("key"), F.col("customers").alias("wide_customers"),
                       F.col("defaults").alias("wide_defaults"))
    exact = [F.col(c).cast("decimal(19,0)") for c in ("defaults", "wide_customers", "wide_defaults", "customers")]
    higher = exact[0] * exact[1] > exact[2] * exact[3]
    total = F.max(F.when(F.col("key.wider") == everyone, F.col("wide_defaults") / F.col("wide_customers")))
    found = (pairs.join(wide, "key").groupBy("free", *attributes, "customers", "defaults")
             .agg(F.every(higher).alias("stands_out"), total.alias("rate")).where("stands_out"))
    return found.select(*attributes, "customers", "defaults", pct("defaults", "customers").alias("default_pct"),
                        (F.col("defaults") - F.col("customers") * F.col("rate")).alias("excess_defaults"))


_SOURCES = {"education": "name_education_type", "income_type": "name_income_type", "gender": "code_gender",
            "family_status": "name_family_status", "loan_type": "name_contract_type"}
_ADJUSTED = ("education", "age_group", "income_type", "gender", "family_status", "loan_type")
MAX_STEPS = 50


def adjusted_default_odds(applications: DataFrame) -> DataFrame:
    """For every value of six attributes the odds of default, net of the other attributes.

    The log-odds of default are a constant and one effect for each attribute; effects carry a penalty of half their
    squares, which makes them unique.  Applicants are counted per combination of values, and every Newton
    step adds up the combinations' gradients inside the tasks, so only sums of the size of the model reach the driver.
    Without both outcomes the odds are NULL.
    """
    columns = [(age_group(whole_years("days_birth")) if a == "age_group" else F.col(_SOURCES[a])).alias(a) for a in _ADJUSTED]
    cells = materialize(applications.select(*columns, "target").groupBy(*_ADJUSTED).agg(
        F.count(F.lit(1)).alias("n"), F.sum("target").cast("bigint").alias("bad")))
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in _ADJUSTED]))
    report = cells.select(pairs.alias("of"), "n", "bad").groupBy("of.attribute", "of.value").agg(
        F.sum("n").alias("customers"), F.sum("bad").alias("defaults"))
    rows = report.collect()  # one for each effect of the model
    index = {(r["attribute"], r["value"]): i + 1 for i, r in enumerate(rows)}
    size = len(rows) + 1
    weights = np.zeros(size)
    total, bad = (sum(r[c] for r in rows if r["attribute"] == _ADJUSTED[0]) for c in ("customers", "defaults"))
    solvable = 0 < bad < total

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradient, curve = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            at = np.array([[index[a, v] for v in batch.column(a).to_pylist()] for a in _ADJUSTED], dtype=np.int64).T.reshape(-1, len(_ADJUSTED))
            design = np.zeros((len(at), size))
            design[:, 0] = 1
            np.put_along_axis(design, at, 1, axis=1)
            n, defaults = (batch.column(c).to_numpy() for c in ("n", "bad"))
            p = 1 / (1 + np.exp(-design @ weights))
            gradient += design.T @ (defaults - n * p)
            curve += (design * (n * p * (1 - p))[:, None]).T @ design
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate((gradient, curve.ravel())).tolist()])], ["sums"])

    penalty = np.concatenate(([0.0], np.ones(size - 1)))
    if solvable:
        weights[0] = np.log(bad / (total - bad))
    for _ in range(MAX_STEPS if solvable else 0):
        parts = cells.mapInArrow(sums, "sums array<double>").toPandas()["sums"]
        whole = np.sum([np.asarray(x) for x in parts], axis=0)
        step = np.linalg.solve(whole[size:].reshape(size, size) + np.diag(penalty), whole[:size] - penalty * weights)
        weights = weights + step * min(1.0, 2 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-9:
            break
    found = [(r["attribute"], r["value"], r["customers"], r["defaults"], float(np.exp(weights[i + 1])) if solvable else None)
             for i, r in enumerate(rows)]
    return applications.sparkSession.createDataFrame(found, "attribute string, value string, customers long, defaults long, adjusted_odds double")


_SETS = [some for k in range(MOST_CONDITIONS + 1) for some in combinations(ATTRIBUTES, k)]
_SAME = " AND ".join(f"(w.free & {1 << len(ATTRIBUTES) - 1 - i} <> 0 OR w.{a} = s.{a})" for i, a in enumerate(ATTRIBUTES))
_GIVEN = " AND ".join(f"(free & {1 << len(ATTRIBUTES) - 1 - i} <> 0 OR {a} IS NOT NULL)" for i, a in enumerate(ATTRIBUTES))

HIGH_RISK_SEGMENTS_SQL = f"""
WITH profile AS ({RISK_SUMMARY_SQL}),
sums AS (SELECT {', '.join(ATTRIBUTES)}, count(*) AS customers, sum(defaulted) AS defaults, grouping_id({', '.join(ATTRIBUTES)}) AS free
         FROM profile GROUP BY GROUPING SETS ({', '.join('(' + ', '.join(s) + ')' for s in _SETS)})),
segments AS (SELECT * FROM sums WHERE {_GIVEN}),
whole AS (SELECT count(*) AS customers, sum(defaulted) AS defaults FROM profile)
SELECT {', '.join('s.' + a for a in ATTRIBUTES)}, s.customers::BIGINT AS customers, s.defaults::BIGINT AS defaults,
       {PCT('s.defaults', 's.customers')} AS default_pct, s.defaults - s.customers * (whole.defaults / whole.customers) AS excess_defaults
FROM segments s, whole
WHERE s.customers > {LEAST_CUSTOMERS} AND s.free <> {(1 << len(ATTRIBUTES)) - 1} AND NOT EXISTS (
  SELECT 1 FROM segments w WHERE w.free & s.free = s.free AND w.free <> s.free AND {_SAME}
    AND s.defaults * w.customers <= w.defaults * s.customers)"""
