"""Ranks, percent ranks and quantiles of a value within a segment, without per-segment sorts.

A window partitioned by income type would put a whole segment -- half of
all applicants for the largest one -- into one task.  Instead:

1. rows are reduced to distinct (segment, value) pairs with their row
   counts, so a value repeated by a third of all rows is one row;
2. these pairs are range-partitioned by segment and value, so each range
   holds neighbouring values and about as many of them as any other;
3. row counts per range give, by a window over the few ranges of a segment,
   the rows in all earlier ranges;
4. a window partitioned by (segment, range) adds the rows before a value
   inside its range, so no task sees a whole segment.

The approximate variant cuts each segment at approximate quantiles instead
and interpolates between them, without the window of step 4.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.joins import join_dimension, materialize
from riskloom.operators.profile import RISK_SUMMARY_SQL

# Buckets per segment for the approximate percent rank; the error stays near 1/APPROX_BUCKETS.
APPROX_BUCKETS = 400
QUANTILE_ACCURACY = 10_000


def _with_bucket(distinct: DataFrame, bounds: DataFrame, seg: str, value: str, stride: int) -> DataFrame:
    """``distinct`` with ``_bucket``, the number of its segment's ``_bounds`` below the value.

    The value is compared with every ``stride``-th bound and then with those up to the next of them.
    """
    steps = F.expr(f"transform(sequence({stride}, size(_bounds), {stride}), i -> _bounds[i - 1])")

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda b: b < F.col(value)))

    placed = join_dimension(distinct, bounds.withColumn("_steps", steps), [seg])
    return (placed.withColumn("_passed", below(F.col("_steps")) * stride)
            .withColumn("_bucket", F.col("_passed") + below(F.slice("_bounds", F.col("_passed") + 1, stride)))
            .drop("_bounds", "_steps", "_passed"))


def _segment_sizes(df: DataFrame, seg: str, value: str) -> DataFrame:
    return df.groupBy(seg).agg(F.count(F.lit(1)).alias("_seg_rows"), F.count(value).alias("_seg_valued"))


def rows_before(df: DataFrame, seg: str, value: str, descending: bool = False, weight: str | None = None) -> DataFrame:
    """Exact count of rows of the same segment strictly before each distinct non-NULL value.

    ``weight`` names a column with how many rows a row stands for.

    Returns one row per distinct (segment, value) with ``_before``.  The
    order is ascending, or descending with ``descending=True``.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    distinct = df.where(F.col(value).isNotNull()).groupBy(seg, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    # Written once, so that a value keeps its range when the ranges are summed and when it is ranked in its own.
    ranged = materialize(distinct.repartitionByRange(F.col(seg), order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(seg).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(seg, "_range").agg(F.sum("_n").alias("_rows"))
               .select(seg, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(seg, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    placed = join_dimension(local, offsets, [seg, "_range"])
    return placed.select(seg, value, (F.col("_offset") + F.col("_local")).cast("bigint").alias("_before"))


def _with_positions(df: DataFrame, seg: str, value: str, descending: bool) -> DataFrame:
    before = rows_before(df, seg, value, descending).select(
        F.col(seg).alias("_bseg"), F.col(value).alias("_bval"), "_before")
    sizes = _segment_sizes(df, seg, value)
    # One row per distinct value on the right; a value shared by many rows is split by adaptive skew handling.
    cond = F.col(seg).eqNullSafe(F.col("_bseg")) & (F.col(value) == F.col("_bval"))
    keyed = df.join(before, cond, "left").drop("_bseg", "_bval")
    out = join_dimension(keyed, sizes, [seg])
    # NULL values come after every valued row of the segment and share one position.
    return out.withColumn("_r", F.when(F.col(value).isNull(), F.col("_seg_valued") + 1)
                          .otherwise(F.col("_before") + 1))


def rank_in_segment(profile: DataFrame, by: str = "income_type", metric: str = "loan_amount") -> DataFrame:
    """Rank of ``metric`` within ``by``, largest first; ties share a rank and the next skips."""
    p = profile.select("customer_id", by, metric)
    ranked = _with_positions(p, by, metric, descending=True)
    return ranked.select("customer_id", by, metric, F.col("_r").cast("int").alias("loan_rank"))


def percent_rank_in_segment(profile: DataFrame, by: str = "income_type",
                            metric: str = "loan_amount") -> DataFrame:
    """(rank - 1) / (rows - 1) of ``metric`` within ``by``, ascending with NULLs last; 0 for one row."""
    p = profile.select("customer_id", by, metric)
    ranked = _with_positions(p, by, metric, descending=False)
    n = F.col("_seg_rows")
    pr = F.when(n <= 1, F.lit(0.0)).otherwise((F.col("_r") - 1).cast("double") / (n - 1).cast("double"))
    return ranked.select("customer_id", by, metric, pr.alias("percent_rank"))


def approx_percent_rank_in_segment(profile: DataFrame, by: str = "income_type", metric: str = "loan_amount",
                                   buckets: int = APPROX_BUCKETS) -> DataFrame:
    """Approximate percent rank within ``by``, non-decreasing in ``metric``; NULL rows exact.

    Rows strictly before a value are taken exactly up to its bucket; inside
    the bucket they are interpolated linearly between the bucket's smallest
    and largest value, except at the largest value, which is exact.  The
    bucket bounds are row-weighted quantiles from mergeable sketches, so the
    interpolated part of a bucket holds about ``1/buckets`` of the segment's
    rows.  Bucketing and interpolation run on the distinct values only (no
    window over them); rows then take their value's position by a join.
    """
    p = profile.select("customer_id", by, metric)
    valued = p.where(F.col(metric).isNotNull())
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = valued.groupBy(by).agg(
        F.percentile_approx(F.col(metric).cast("double"), cuts, max(QUANTILE_ACCURACY, 10 * buckets)).alias("_bounds"))
    distinct = materialize(valued.groupBy(by, metric).agg(F.count(F.lit(1)).alias("_n"))
                           .withColumn("_o", F.col(metric).cast("double")))
    bucketed = _with_bucket(distinct, bounds, by, "_o", math.isqrt(buckets))
    stats = (bucketed.groupBy(by, "_bucket")
             .agg(F.sum("_n").alias("_c"), F.min("_o").alias("_lo"), F.max("_o").alias("_hi"),
                  F.max_by("_n", "_o").alias("_c_hi")))
    earlier = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_lower", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    placed = join_dimension(bucketed, stats, [by, "_bucket"])
    spread = (F.col("_c") - F.col("_c_hi")).cast("double")
    frac = F.coalesce(F.try_divide(F.col("_o") - F.col("_lo"), F.col("_hi") - F.col("_lo")), F.lit(0.0))
    inside = F.when(F.col("_o") == F.col("_hi"), spread).otherwise(spread * frac)
    positions = placed.select(F.col(by).alias("_bseg"), F.col(metric).alias("_bval"),
                              (F.col("_lower") + inside).alias("_before"))
    # One row per distinct value on the right; a value shared by many rows is split by adaptive skew handling.
    cond = F.col(by).eqNullSafe(F.col("_bseg")) & (F.col(metric) == F.col("_bval"))
    rows = join_dimension(p.join(positions, cond, "left").drop("_bseg", "_bval"), _segment_sizes(p, by, metric),
                          [by])
    before = F.when(F.col(metric).isNull(), F.col("_seg_valued").cast("double")).otherwise(F.col("_before"))
    n = F.col("_seg_rows")
    pr = F.when(n <= 1, F.lit(0.0)).otherwise(before / (n - 1).cast("double"))
    return rows.select("customer_id", by, metric, pr.alias("approx_percent_rank"))


DECILES = tuple(round(i / 10, 1) for i in range(1, 10))


def loan_amount_quantiles(applications: DataFrame, by: str = "name_income_type", value: str = "amt_credit",
                          quantiles: tuple[float, ...] = DECILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``value`` per segment from mergeable sketches (no sort of a segment)."""
    g = (applications.where(F.col(value).isNotNull()).groupBy(F.col(by).alias("income_type"))
         .agg(F.percentile_approx(value, list(quantiles), accuracy).alias("_q")))
    qs = F.array(*[F.lit(q) for q in quantiles])
    return (g.select("income_type", F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_q").alias("loan_amount")))
                     .alias("_z"))
            .select("income_type", F.col("_z.quantile").cast("double").alias("quantile"),
                    F.col("_z.loan_amount").cast("double").alias("loan_amount"))
            .orderBy(F.col("income_type").asc_nulls_first(), "quantile"))


# Reference SQL (DuckDB over the raw tables) for the exact ranks.
def _rank_sql(select: str) -> str:
    return f"WITH profile AS ({RISK_SUMMARY_SQL})\n{select}"


RANK_IN_SEGMENT_SQL = _rank_sql("""
SELECT customer_id, income_type, loan_amount,
       rank() OVER (PARTITION BY income_type ORDER BY loan_amount DESC NULLS LAST)::INTEGER AS loan_rank
FROM profile""")

PERCENT_RANK_IN_SEGMENT_SQL = _rank_sql("""
SELECT customer_id, income_type, loan_amount,
       percent_rank() OVER (PARTITION BY income_type ORDER BY loan_amount ASC NULLS LAST) AS percent_rank
FROM profile""")
