"""Portfolio reports over the published risk profile (and a few over applications).

These are the calculations behind the workbook sheets and dashboard pages:
totals, default rates by dimension, tier and loss shares, cross-tabs, a
decomposition tree, a slicer and a reconciliation.  Each one is a grouped
aggregate whose partial step runs map-side; windows appear only over the
aggregated rows (a handful of tiers or segments), never over applicants.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.bands import DASHBOARD_AGE_EDGES, RISK_TIERS, band
from riskloom.functions.numeric import pct, rnd, safe_div, whole_years
from riskloom.functions.ordering import sort_report
from riskloom.functions.sqltext import PCT, R
from riskloom.operators.profile import RISK_SUMMARY_SQL
from riskloom.operators.segments import SEGMENT_EXPECTED_LOSS_SQL, segment_expected_loss, segment_pd


def _el_sum() -> Column:
    # Customer ELs are whole numbers, so a double sum is exact far beyond any portfolio size.
    return F.coalesce(F.sum("expected_loss"), F.lit(0.0)).cast("double")


def _no_el() -> Column:
    return F.count_if(F.col("expected_loss").isNull()).cast("bigint")


def portfolio_kpis(profile: DataFrame) -> DataFrame:
    """One row: customers, defaults, default %, loan total and mean, EL total, NULL-EL count, High Risk %."""
    return (profile.agg(F.count(F.lit(1)).alias("customers"),
                        F.sum("defaulted").cast("bigint").alias("defaults"),
                        F.sum("loan_amount").cast("double").alias("total_loan"),
                        F.avg("loan_amount").alias("_avg_loan"),
                        _el_sum().alias("total_expected_loss"),
                        _no_el().alias("customers_without_el"),
                        F.count_if(F.col("risk_tier") == "High Risk").alias("_high"))
            .select("customers", "defaults", pct("defaults", "customers").alias("default_pct"),
                    "total_loan", rnd("_avg_loan", 2).alias("avg_loan"), "total_expected_loss",
                    "customers_without_el", pct("_high", "customers").alias("high_risk_pct")))


def default_rates(df: DataFrame, key: Column, name: str, label: str = "defaulted") -> DataFrame:
    """Customers, defaults and default % per value of ``key`` (NULL is its own group)."""
    return (df.groupBy(key.alias(name))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum(label).cast("bigint").alias("defaults"))
            .select(name, "customers", "defaults", pct("defaults", "customers").alias("default_pct")))


def default_rate_by_education(applications: DataFrame) -> DataFrame:
    """Default rate per education level and its multiple of the lowest level's rate."""
    rates = default_rates(applications, F.col("name_education_type"), "education", "target")
    rate = safe_div("defaults", "customers")
    # One row per education level: the unpartitioned window runs over a handful of rows.
    lowest = F.min(rate).over(Window.partitionBy())
    return (rates.select("education", "customers", "defaults", "default_pct",
                         rnd(F.try_divide(rate, lowest), 2).alias("multiple_of_lowest"))
            .orderBy(F.col("education").asc_nulls_first()))


def default_rate_by_age(applications: DataFrame, edges: Sequence[int] = DASHBOARD_AGE_EDGES) -> DataFrame:
    """Default rate per age band, youngest band first; an unknown age lands in the top band."""
    age = whole_years("days_birth")
    rates = default_rates(applications.withColumn("_age", age), band("_age", edges), "age_band", "target")
    order = F.when(F.col("age_band").startswith("Under"), F.lit(-1)).otherwise(
        F.regexp_extract("age_band", r"^(\d+)", 1).cast("int"))
    return rates.orderBy(order)


def default_rate_by_income_type(applications: DataFrame) -> DataFrame:
    """Default rate per income type, every segment regardless of size."""
    return (default_rates(applications, F.col("name_income_type"), "income_type", "target")
            .orderBy(F.col("income_type").asc_nulls_first()))


# Upper edges of the debt-to-income bands; 3 and 5 are also edges of the risk tiers.
DTI_EDGES = (1, 2, 3, 4, 5, 10)


def default_rate_by_dti_band(applications: DataFrame, edges: Sequence[int] = DTI_EDGES) -> DataFrame:
    """Default rate per band of loan over annual income; a ratio on an edge belongs to the lower band.

    Applicants without a ratio (zero income) are a row of their own, with a NULL band.
    """
    dti = F.col("_dti")
    label = F.when(dti <= edges[0], f"Up to {edges[0]}")
    for low, high in zip(edges, edges[1:]):
        label = label.when(dti <= high, f"Over {low} to {high}")
    label = label.when(dti > edges[-1], f"Over {edges[-1]}")
    rated = applications.withColumn("_dti", rnd(safe_div("amt_credit", "amt_income_total"), 2))
    return sort_report(default_rates(rated, label, "dti_band", "target"), "dti_band")


def risk_tier_distribution(profile: DataFrame) -> DataFrame:
    """Customers and share of all customers per risk tier."""
    counts = profile.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return (counts.select("risk_tier", "customers", pct("customers", total).alias("share_pct"))
            .orderBy("risk_tier"))


def expected_loss_breakdown(profile: DataFrame,
                            dims: Sequence[str] = ("income_type", "risk_tier", "age_group")) -> DataFrame:
    """Customer EL per value of each dimension separately, as grouping sets in one pass."""
    g = (profile.groupingSets([[F.col(d)] for d in dims], *[F.col(d) for d in dims])
         .agg(*[F.grouping(d).alias(f"_g_{d}") for d in dims],
              F.count(F.lit(1)).alias("customers"), _el_sum().alias("total_expected_loss"),
              _no_el().alias("customers_without_el")))
    dim = value = None
    for d in dims:
        kept = F.col(f"_g_{d}") == 0
        dim = F.when(kept, F.lit(d)) if dim is None else dim.when(kept, F.lit(d))
        value = F.when(kept, F.col(d).cast("string")) if value is None else value.when(kept, F.col(d).cast("string"))
    return (g.select(dim.alias("dimension"), value.alias("value"), "customers", "total_expected_loss",
                     "customers_without_el")
            .orderBy("dimension", F.col("value").asc_nulls_first()))


def loss_concentration(profile: DataFrame, by: str = "risk_tier") -> DataFrame:
    """Share of customers against share of customer EL per group."""
    g = profile.groupBy(by).agg(F.count(F.lit(1)).alias("customers"), _el_sum().alias("expected_loss"))
    everyone = Window.partitionBy()
    return (g.select(by, "customers", pct("customers", F.sum("customers").over(everyone))
                     .alias("customer_share_pct"),
                     "expected_loss",
                     pct("expected_loss", F.sum("expected_loss").over(everyone)).alias("el_share_pct"))
            .orderBy(by))


COHORT_ROWS = ("education", "age_group", "income_type", "family_status")


def cohort_pivot(profile: DataFrame, rows: Sequence[str] = COHORT_ROWS, cols: str = "risk_tier",
                 col_values: Sequence[str] = RISK_TIERS) -> DataFrame:
    """Default % per row value with one column per tier, for several row dimensions at once.

    The row dimensions are grouping sets, so the profile is scanned once; the
    tier columns are conditional aggregates over a fixed list of values.
    """
    aggs = [F.count(F.lit(1)).alias("customers"), F.sum("defaulted").alias("_d")]
    for v in col_values:
        tag = v.split()[0].lower()
        aggs += [F.count_if(F.col(cols) == v).alias(f"_n_{tag}"),
                 F.sum(F.when(F.col(cols) == v, F.col("defaulted"))).alias(f"_d_{tag}")]
    g = profile.groupingSets([[F.col(r)] for r in rows], *[F.col(r) for r in rows]).agg(
        *[F.grouping(r).alias(f"_g_{r}") for r in rows], *aggs)
    dim = value = None
    for r in rows:
        kept = F.col(f"_g_{r}") == 0
        dim = F.when(kept, F.lit(r)) if dim is None else dim.when(kept, F.lit(r))
        value = F.when(kept, F.col(r).cast("string")) if value is None else value.when(kept, F.col(r).cast("string"))
    cells = [pct(f"_d_{v.split()[0].lower()}", f"_n_{v.split()[0].lower()}")
             .alias(f"{v.split()[0].lower()}_risk_default_pct") for v in col_values]
    return (g.select(dim.alias("row_dimension"), value.alias("row_value"), "customers", *cells,
                     pct("_d", "customers").alias("all_default_pct"))
            .orderBy("row_dimension", F.col("row_value").asc_nulls_first()))


def risk_heatmap(profile: DataFrame, rows: str = "education", cols: str = "age_group") -> DataFrame:
    """Customers, defaults and default % for each (rows, cols) pair present."""
    return (profile.groupBy(rows, cols)
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("defaulted").cast("bigint").alias("defaults"))
            .select(rows, cols, "customers", "defaults", pct("defaults", "customers").alias("default_pct"))
            .orderBy(F.col(rows).asc_nulls_first(), cols))


def decomposition_tree(profile: DataFrame,
                       path: Sequence[str] = ("risk_tier", "income_type", "education"),
                       measure: str = "expected_loss") -> DataFrame:
    """A measure (customer EL by default) split level by level along ``path``, with each node's share of its parent.

    ``rollup`` yields every node in one aggregate; each node then finds its
    parent by an equi-join on (level, parent path) with NULL-safe keys
    against the node table, which holds one row per node.
    """
    depth = len(path)
    total = F.coalesce(F.sum(measure), F.lit(0.0)).cast("double")
    g = (profile.rollup(*path)
         .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("customers"),
              total.alias("total_expected_loss")))
    # grouping_id has bit (depth-1-i) set when path[i] is rolled up; level = columns kept.
    level = F.lit(depth)
    for i in range(depth):
        level = level - F.col("_gid").bitwiseAND(F.lit(1 << (depth - 1 - i))).cast("boolean").cast("int")
    nodes = g.withColumn("level", level.cast("int")).drop("_gid")
    # Each node names its parent: the first level-1 path columns, deeper ones rolled up (NULL).
    keyed = nodes.select("*", *[F.when(F.col("level") - 1 > i, F.col(c)).alias(f"_k_{c}")
                                for i, c in enumerate(path)])
    parents = nodes.select(*[F.col(c).alias(f"_p_{c}") for c in path],
                           (F.col("level") + 1).alias("_child_level"), F.col("total_expected_loss").alias("_p_total"))
    cond = F.col("level") == F.col("_child_level")
    for c in path:
        cond = cond & F.col(f"_k_{c}").eqNullSafe(F.col(f"_p_{c}"))
    joined = keyed.join(parents, cond, "left")
    return (joined.select("level", *path, "customers", "total_expected_loss",
                          pct("total_expected_loss", "_p_total").alias("share_of_parent_pct"))
            .orderBy("level", *[F.col(c).asc_nulls_first() for c in path]))


def slice_filter(selections: Mapping[str, Sequence[str]]) -> Column:
    """OR within a dimension, AND across dimensions; no selection keeps every row; NULL never matches."""
    cond = F.lit(True)
    for dim, values in selections.items():
        if values:
            cond = cond & F.coalesce(F.col(dim).isin(list(values)), F.lit(False))
    return cond


def slice_portfolio(profile: DataFrame, selections: Mapping[str, Sequence[str]]) -> DataFrame:
    """Portfolio figures over the rows a dashboard slicer keeps."""
    return (profile.where(slice_filter(selections))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("defaulted").cast("bigint").alias("defaults"),
                 F.coalesce(F.sum("loan_amount"), F.lit(0.0)).cast("double").alias("total_loan"),
                 _el_sum().alias("total_expected_loss"))
            .select("customers", F.coalesce("defaults", F.lit(0)).cast("bigint").alias("defaults"),
                    pct("defaults", "customers").alias("default_pct"), "total_loan", "total_expected_loss"))


def cohort_reconciliation(left: DataFrame, right: DataFrame, keys: tuple[str, str] = ("segment", "segment"),
                          counts: Sequence[tuple[str, str]] = (("customers", "customers"),
                                                               ("defaults", "defaults")),
                          tol: int = 0) -> DataFrame:
    """Full NULL-safe match of two keyed reports with a status per key.

    ``left`` and ``right`` hold one row per key; ``counts`` pairs the columns
    compared, which match when they differ by at most ``tol``.  Status is
    ``left_only``, ``right_only``, ``match`` or ``mismatch``.
    """
    lk, rk = keys
    lsel = left.select(F.col(lk).alias("_lk"), F.lit(True).alias("_l"),
                       *[F.col(a).cast("bigint").alias(f"left_{a}") for a, _ in counts])
    rsel = right.select(F.col(rk).alias("_rk"), F.lit(True).alias("_r"),
                        *[F.col(b).cast("bigint").alias(f"right_{b}") for _, b in counts])
    j = lsel.join(rsel, lsel["_lk"].eqNullSafe(rsel["_rk"]), "full")
    agree = F.lit(True)
    for a, b in counts:
        gap = F.abs(F.col(f"left_{a}") - F.col(f"right_{b}"))
        agree = agree & F.coalesce(gap <= tol, F.col(f"left_{a}").isNull() & F.col(f"right_{b}").isNull())
    status = (F.when(F.col("_r").isNull(), "left_only").when(F.col("_l").isNull(), "right_only")
              .when(agree, "match").otherwise("mismatch"))
    seg = F.when(F.col("_l").isNotNull(), F.col("_lk")).otherwise(F.col("_rk"))
    return (j.select(seg.alias("segment"), *[f"left_{a}" for a, _ in counts],
                     *[f"right_{b}" for _, b in counts], status.alias("status"))
            .orderBy(F.col("segment").asc_nulls_first()))


def segment_reconciliation(applications: DataFrame) -> DataFrame:
    """Large-segment default figures against the all-segment income-type report."""
    left = segment_pd(applications).select(F.col("income_segment").alias("segment"),
                                           F.col("total_customers").alias("customers"),
                                           F.col("total_defaults").alias("defaults"))
    right = default_rate_by_income_type(applications).select(F.col("income_type").alias("segment"),
                                                             "customers", "defaults")
    return cohort_reconciliation(left, right)


def expected_loss_cube(profile: DataFrame, dims: Sequence[str] = ("risk_tier", "income_type", "age_group")
                       ) -> DataFrame:
    """Customers, defaults, default % and customer EL over every subset of ``dims``.

    ``grouping_level`` has bit 2**(n-1-i) set when ``dims[i]`` is rolled up.
    """
    return (profile.cube(*dims)
            .agg(F.grouping_id().cast("int").alias("grouping_level"), F.count(F.lit(1)).alias("customers"),
                 F.sum("defaulted").cast("bigint").alias("defaults"), _el_sum().alias("total_expected_loss"))
            .select("grouping_level", *dims, "customers", "defaults",
                    pct("defaults", "customers").alias("default_pct"), "total_expected_loss")
            .orderBy("grouping_level", *[F.col(d).asc_nulls_first() for d in dims]))


def largest_expected_losses(profile: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` applicants with the largest customer EL (ties by key), numbered from 1.

    Sort plus limit runs as a per-task top-k; only ``n`` rows reach the final
    numbering.
    """
    order = [F.col("expected_loss").desc(), F.col("customer_id").asc()]
    top = (profile.where(F.col("expected_loss").isNotNull())
           .select("customer_id", "income_type", "risk_tier", "loan_amount", "expected_loss")
           .orderBy(*order).limit(n))
    return (top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       "customer_id", "income_type", "risk_tier", "loan_amount", "expected_loss")
            .orderBy("position"))


def expected_loss_comparison(applications: DataFrame, profile: DataFrame) -> DataFrame:
    """Segment-model EL beside the summed customer EL of each large income segment."""
    seg = segment_expected_loss(applications).select("income_segment", "total_segment_expected_loss")
    cust = (profile.where(F.col("income_type").isNotNull()).groupBy("income_type")
            .agg(_el_sum().alias("customer_expected_loss"), _no_el().alias("customers_without_el")))
    j = seg.join(cust, seg["income_segment"] == cust["income_type"], "left")
    c_el = F.coalesce("customer_expected_loss", F.lit(0.0))
    return (j.select("income_segment",
                     F.col("total_segment_expected_loss").alias("segment_expected_loss"),
                     c_el.alias("customer_expected_loss"),
                     F.coalesce("customers_without_el", F.lit(0)).cast("bigint").alias("customers_without_el"),
                     (c_el - F.col("total_segment_expected_loss")).alias("difference"))
            .orderBy("income_segment"))


def default_rate_by_refusals(profile: DataFrame, top: int = 3) -> DataFrame:
    """Default rate per count of refused earlier applications; ``top`` or more refusals form one group.

    Pooling the long tail keeps each group large enough for its rate to mean
    something; no customer is left out.
    """
    n = F.col("num_refusals")
    label = F.when(n >= top, F.lit(f"{top}+")).otherwise(n.cast("string"))
    return (default_rates(profile, label, "refusals", "defaulted")
            .orderBy(F.regexp_extract("refusals", r"^(\d+)", 1).cast("int")))


def default_rate_by_risk_tier(profile: DataFrame) -> DataFrame:
    """Default rate per risk tier, High to Low, to check that the tiers order actual defaults."""
    order = F.when(F.col("risk_tier") == "High Risk", 0).when(F.col("risk_tier") == "Medium Risk", 1).otherwise(2)
    return default_rates(profile, F.col("risk_tier"), "risk_tier", "defaulted").orderBy(order)


# Reference SQL (DuckDB over the raw tables) for the reports.
def _over_profile(select: str) -> str:
    return f"WITH profile AS ({RISK_SUMMARY_SQL})\n{select}"


PORTFOLIO_KPIS_SQL = _over_profile(f"""
SELECT count(*)::BIGINT AS customers, sum(defaulted)::BIGINT AS defaults,
       {PCT('sum(defaulted)', 'count(*)')} AS default_pct, sum(loan_amount)::DOUBLE AS total_loan,
       {R('avg(loan_amount)', 2)} AS avg_loan, coalesce(sum(expected_loss), 0)::DOUBLE AS total_expected_loss,
       count(*) FILTER (WHERE expected_loss IS NULL)::BIGINT AS customers_without_el,
       {PCT("count(*) FILTER (WHERE risk_tier = 'High Risk')", 'count(*)')} AS high_risk_pct
FROM profile""")

DEFAULT_RATE_BY_EDUCATION_SQL = f"""
WITH g AS (SELECT NAME_EDUCATION_TYPE AS education, count(*) AS customers, sum(TARGET) AS defaults,
                  sum(TARGET)::DOUBLE / count(*) AS rate
           FROM loan_applications GROUP BY NAME_EDUCATION_TYPE)
SELECT education, customers::BIGINT AS customers, defaults::BIGINT AS defaults,
       {PCT('defaults', 'customers')} AS default_pct,
       {R('rate / NULLIF(min(rate) OVER (), 0)', 2)} AS multiple_of_lowest
FROM g"""

DEFAULT_RATE_BY_AGE_SQL = f"""
WITH a AS (SELECT TARGET, abs(DAYS_BIRTH) // 365 AS age FROM loan_applications)
SELECT CASE WHEN age < 25 THEN 'Under 25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_band,
       count(*)::BIGINT AS customers, sum(TARGET)::BIGINT AS defaults,
       {PCT('sum(TARGET)', 'count(*)')} AS default_pct
FROM a GROUP BY 1"""

DEFAULT_RATE_BY_INCOME_TYPE_SQL = f"""
SELECT NAME_INCOME_TYPE AS income_type, count(*)::BIGINT AS customers, sum(TARGET)::BIGINT AS defaults,
       {PCT('sum(TARGET)', 'count(*)')} AS default_pct
FROM loan_applications GROUP BY NAME_INCOME_TYPE"""

RISK_TIER_DISTRIBUTION_SQL = _over_profile(f"""
SELECT risk_tier, count(*)::BIGINT AS customers,
       {PCT('count(*)', 'sum(count(*)) OVER ()')} AS share_pct
FROM profile GROUP BY risk_tier""")

EXPECTED_LOSS_BREAKDOWN_SQL = _over_profile("""
SELECT 'income_type' AS dimension, income_type AS value, count(*)::BIGINT AS customers,
       coalesce(sum(expected_loss), 0)::DOUBLE AS total_expected_loss,
       count(*) FILTER (WHERE expected_loss IS NULL)::BIGINT AS customers_without_el
FROM profile GROUP BY income_type
UNION ALL
SELECT 'risk_tier', risk_tier, count(*), coalesce(sum(expected_loss), 0),
       count(*) FILTER (WHERE expected_loss IS NULL) FROM profile GROUP BY risk_tier
UNION ALL
SELECT 'age_group', age_group, count(*), coalesce(sum(expected_loss), 0),
       count(*) FILTER (WHERE expected_loss IS NULL) FROM profile GROUP BY age_group""")

LOSS_CONCENTRATION_SQL = _over_profile(f"""
, g AS (SELECT risk_tier, count(*) AS customers, coalesce(sum(expected_loss), 0) AS el
           FROM profile GROUP BY risk_tier)
SELECT risk_tier, customers::BIGINT AS customers,
       {PCT('customers', 'sum(customers) OVER ()')} AS customer_share_pct,
       el::DOUBLE AS expected_loss, {PCT('el', 'sum(el) OVER ()')} AS el_share_pct
FROM g""")


def _cohort_sql(dim: str) -> str:
    cells = ", ".join(
        f"{PCT(f'sum(defaulted) FILTER (WHERE risk_tier = {chr(39)}{t}{chr(39)})', f'count(*) FILTER (WHERE risk_tier = {chr(39)}{t}{chr(39)})')}"
        f" AS {t.split()[0].lower()}_risk_default_pct" for t in RISK_TIERS)
    return (f"SELECT '{dim}' AS row_dimension, {dim}::VARCHAR AS row_value, count(*)::BIGINT AS customers, "
            f"{cells}, {PCT('sum(defaulted)', 'count(*)')} AS all_default_pct FROM profile GROUP BY {dim}")


COHORT_PIVOT_SQL = _over_profile("\nUNION ALL\n".join(_cohort_sql(d) for d in COHORT_ROWS))

RISK_HEATMAP_SQL = _over_profile(f"""
SELECT education, age_group, count(*)::BIGINT AS customers, sum(defaulted)::BIGINT AS defaults,
       {PCT('sum(defaulted)', 'count(*)')} AS default_pct
FROM profile GROUP BY education, age_group""")

DECOMPOSITION_TREE_SQL = _over_profile(f"""
, n AS (
  SELECT 0 AS level, NULL::VARCHAR AS risk_tier, NULL::VARCHAR AS income_type, NULL::VARCHAR AS education,
         count(*) AS customers, coalesce(sum(expected_loss), 0) AS el FROM profile
  UNION ALL
  SELECT 1, risk_tier, NULL, NULL, count(*), coalesce(sum(expected_loss), 0) FROM profile GROUP BY risk_tier
  UNION ALL
  SELECT 2, risk_tier, income_type, NULL, count(*), coalesce(sum(expected_loss), 0)
  FROM profile GROUP BY risk_tier, income_type
  UNION ALL
  SELECT 3, risk_tier, income_type, education, count(*), coalesce(sum(expected_loss), 0)
  FROM profile GROUP BY risk_tier, income_type, education)
SELECT c.level::INTEGER AS level, c.risk_tier, c.income_type, c.education, c.customers::BIGINT AS customers,
       c.el::DOUBLE AS total_expected_loss, {PCT('c.el', 'p.el')} AS share_of_parent_pct
FROM n c LEFT JOIN n p ON p.level = c.level - 1
  AND (p.level < 1 OR p.risk_tier IS NOT DISTINCT FROM c.risk_tier)
  AND (p.level < 2 OR p.income_type IS NOT DISTINCT FROM c.income_type)""")

SLICE_PORTFOLIO_SQL = _over_profile(f"""
SELECT count(*)::BIGINT AS customers, coalesce(sum(defaulted), 0)::BIGINT AS defaults,
       {PCT('sum(defaulted)', 'count(*)')} AS default_pct, coalesce(sum(loan_amount), 0)::DOUBLE AS total_loan,
       coalesce(sum(expected_loss), 0)::DOUBLE AS total_expected_loss
FROM profile
WHERE income_type IN ('Working', 'Commercial associate') AND age_group IN ('30-44', '45-59')""")

COHORT_RECONCILIATION_SQL = """
WITH r AS (SELECT NAME_INCOME_TYPE AS segment, count(*) AS customers, sum(TARGET) AS defaults
           FROM loan_applications GROUP BY NAME_INCOME_TYPE),
l AS (SELECT * FROM r WHERE customers > 500)
SELECT CASE WHEN l.customers IS NOT NULL THEN l.segment ELSE r.segment END AS segment,
       l.customers::BIGINT AS left_customers, l.defaults::BIGINT AS left_defaults,
       r.customers::BIGINT AS right_customers, r.defaults::BIGINT AS right_defaults,
       CASE WHEN r.customers IS NULL THEN 'left_only' WHEN l.customers IS NULL THEN 'right_only'
            WHEN l.customers = r.customers AND l.defaults = r.defaults THEN 'match' ELSE 'mismatch' END AS status
FROM l FULL JOIN r ON l.segment IS NOT DISTINCT FROM r.segment"""

EXPECTED_LOSS_CUBE_SQL = _over_profile(f"""
SELECT grouping(risk_tier, income_type, age_group)::INTEGER AS grouping_level, risk_tier, income_type,
       age_group, count(*)::BIGINT AS customers, sum(defaulted)::BIGINT AS defaults,
       {PCT('sum(defaulted)', 'count(*)')} AS default_pct,
       coalesce(sum(expected_loss), 0)::DOUBLE AS total_expected_loss
FROM profile GROUP BY CUBE (risk_tier, income_type, age_group)""")

LARGEST_EXPECTED_LOSSES_SQL = _over_profile("""
SELECT row_number() OVER (ORDER BY expected_loss DESC, customer_id)::INTEGER AS position, customer_id,
       income_type, risk_tier, loan_amount, expected_loss
FROM profile WHERE expected_loss IS NOT NULL
ORDER BY expected_loss DESC, customer_id LIMIT 100""")

EXPECTED_LOSS_COMPARISON_SQL = _over_profile(f"""
, s AS ({SEGMENT_EXPECTED_LOSS_SQL}),
c AS (SELECT income_type, coalesce(sum(expected_loss), 0) AS el,
             count(*) FILTER (WHERE expected_loss IS NULL) AS no_el
      FROM profile WHERE income_type IS NOT NULL GROUP BY income_type)
SELECT s.income_segment, s.total_segment_expected_loss AS segment_expected_loss,
       coalesce(c.el, 0)::DOUBLE AS customer_expected_loss, coalesce(c.no_el, 0)::BIGINT AS customers_without_el,
       (coalesce(c.el, 0) - s.total_segment_expected_loss)::DOUBLE AS difference
FROM s LEFT JOIN c ON s.income_segment = c.income_type""")


def bureau_exposure_by_credit_type(bureau: DataFrame, profile: DataFrame) -> DataFrame:
    """Bureau credits, active credits, active exposure and overdue amount per credit type, currency and tier.

    Bureau rows are first reduced to (applicant, credit type, currency); the
    reduced rows take the applicant's risk tier from the profile (NULL for
    applicants without a profile row) and are summed per group.  Active
    means the status is exactly 'Active'; money is rounded to whole units.
    """
    active = F.col("credit_active") == "Active"
    per_applicant = (bureau.groupBy(F.col("sk_id_curr").cast("bigint").alias("customer_id"), "credit_type",
                                    "credit_currency")
                     .agg(F.count(F.lit(1)).alias("_n"), F.count_if(active).alias("_active"),
                          F.sum(F.when(active, F.col("amt_credit_sum"))).alias("_exposure"),
                          F.sum("amt_credit_sum_overdue").alias("_overdue")))
    tiers = profile.select("customer_id", "risk_tier")
    g = (per_applicant.join(tiers, "customer_id", "left")
         .groupBy("credit_type", "credit_currency", "risk_tier")
         .agg(F.sum("_n").cast("bigint").alias("bureau_credits"), F.sum("_active").cast("bigint").alias("active_credits"),
              F.sum("_exposure").alias("_e"), F.sum("_overdue").alias("_o")))
    return (g.select("credit_type", "credit_currency", "risk_tier", "bureau_credits", "active_credits",
                     F.coalesce(rnd("_e", 0), F.lit(0.0)).alias("active_exposure"),
                     F.coalesce(rnd("_o", 0), F.lit(0.0)).alias("overdue_amount"))
            .orderBy(F.col("credit_type").asc_nulls_first(), F.col("credit_currency").asc_nulls_first(),
                     F.col("risk_tier").asc_nulls_first()))


BUREAU_EXPOSURE_BY_CREDIT_TYPE_SQL = _over_profile(f"""
, b AS (SELECT SK_ID_CURR, CREDIT_TYPE, CREDIT_CURRENCY, count(*) AS n,
               count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS act,
               sum(AMT_CREDIT_SUM) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS e, sum(AMT_CREDIT_SUM_OVERDUE) AS o
        FROM bureau_credits GROUP BY 1, 2, 3)
SELECT b.CREDIT_TYPE AS credit_type, b.CREDIT_CURRENCY AS credit_currency, p.risk_tier,
       sum(n)::BIGINT AS bureau_credits, sum(act)::BIGINT AS active_credits,
       coalesce({R('sum(e)', 0)}, 0) AS active_exposure, coalesce({R('sum(o)', 0)}, 0) AS overdue_amount
FROM b LEFT JOIN profile p ON b.SK_ID_CURR = p.customer_id
GROUP BY 1, 2, 3""")


def vintage_default_rates(applications: DataFrame, bureau: DataFrame, days_per_year: int = 365) -> DataFrame:
    """Default rate by the age of the applicant's oldest bureau credit, in whole years before application.

    Bureau rows are reduced to the earliest opening day per applicant before
    the join, so each applicant meets the applications as one row however
    many credits it holds.  ``history_years`` is the whole number of years
    between that opening and the application; applicants without a dated
    bureau credit form the NULL group.
    """
    earliest = (bureau.groupBy(F.col("sk_id_curr").cast("bigint").alias("sk_id_curr"))
                .agg(F.min("days_credit").alias("_earliest")))
    apps = applications.select(F.col("sk_id_curr").cast("bigint").alias("sk_id_curr"), "target")
    years = F.floor(-F.col("_earliest") / F.lit(days_per_year))
    return (default_rates(apps.join(earliest, "sk_id_curr", "left"), years, "history_years", "target")
            .orderBy(F.col("history_years").asc_nulls_first()))


VINTAGE_DEFAULT_RATES_SQL = f"""
WITH e AS (SELECT SK_ID_CURR, min(DAYS_CREDIT) AS earliest FROM bureau_credits GROUP BY 1)
SELECT floor(-e.earliest / 365.0)::BIGINT AS history_years, count(*)::BIGINT AS customers,
       sum(a.TARGET)::BIGINT AS defaults, {PCT('sum(a.TARGET)', 'count(*)')} AS default_pct
FROM loan_applications a LEFT JOIN e ON a.SK_ID_CURR = e.SK_ID_CURR
GROUP BY 1"""


DEFAULT_RATE_BY_REFUSALS_SQL = _over_profile(f"""
SELECT CASE WHEN num_refusals >= 3 THEN '3+' ELSE num_refusals::VARCHAR END AS refusals,
       count(*)::BIGINT AS customers, sum(defaulted)::BIGINT AS defaults,
       {PCT('sum(defaulted)', 'count(*)')} AS default_pct
FROM profile GROUP BY 1""")

DEFAULT_RATE_BY_RISK_TIER_SQL = _over_profile(f"""
SELECT risk_tier, count(*)::BIGINT AS customers, sum(defaulted)::BIGINT AS defaults,
       {PCT('sum(defaulted)', 'count(*)')} AS default_pct
FROM profile GROUP BY 1""")

DEFAULT_RATE_BY_DTI_BAND_SQL = f"""
SELECT CASE WHEN dti <= 1 THEN 'Up to 1' WHEN dti <= 2 THEN 'Over 1 to 2' WHEN dti <= 3 THEN 'Over 2 to 3'
            WHEN dti <= 4 THEN 'Over 3 to 4' WHEN dti <= 5 THEN 'Over 4 to 5' WHEN dti <= 10 THEN 'Over 5 to 10'
            WHEN dti > 10 THEN 'Over 10' END AS dti_band,
       count(*)::BIGINT AS customers, sum(TARGET)::BIGINT AS defaults, {PCT('sum(TARGET)', 'count(*)')} AS default_pct
FROM (SELECT TARGET, {R('AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0)', 2)} AS dti FROM loan_applications) GROUP BY 1"""
