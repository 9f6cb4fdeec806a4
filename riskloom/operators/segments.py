"""Default rate (PD), exposure (EAD) and expected loss (EL) per applicant segment.

All segment figures come from one grouped pass over the applications:
Spark computes count, defaults and both means in the same partial and final
hash aggregate, so the table is scanned once for PD and EAD together.  The
expected-loss arithmetic then runs on the rounded segment figures in exact
decimals, as the published report does: PD to 4 places, EAD to whole units,
EL per customer to whole units, and only then times the head count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import rnd, round_decimal
from riskloom.functions.sqltext import R

DEFAULT_SEGMENT = "name_income_type"
# A segment needs more than this many applicants to be reported.
MIN_SEGMENT_SIZE = 500
DEFAULT_LGD = 0.45

# Applicant dimensions of the by-dimension expected-loss report, with their source columns.
EL_DIMENSIONS = (
    ("income_type", "name_income_type"),
    ("education", "name_education_type"),
    ("family_status", "name_family_status"),
    ("loan_type", "name_contract_type"),
)


def segment_stats(applications: DataFrame, by: str = DEFAULT_SEGMENT) -> DataFrame:
    """Applicants, defaults, mean label and mean loan per segment in one pass (NULL is a segment)."""
    return (applications.groupBy(F.col(by).alias("segment"))
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 F.sum("target").cast("bigint").alias("total_defaults"),
                 F.avg("target").alias("_mean_target"),
                 F.avg("amt_credit").alias("_mean_credit")))


def segment_pd(applications: DataFrame, by: str = DEFAULT_SEGMENT,
               size_above: int = MIN_SEGMENT_SIZE) -> DataFrame:
    """Applicants, defaults and PD (4 places) of segments larger than ``size_above``, PD first."""
    s = segment_stats(applications, by).where(F.col("total_customers") > size_above)
    return (s.select(F.col("segment").alias("income_segment"), "total_customers", "total_defaults",
                     rnd("_mean_target", 4).alias("pd"))
            .orderBy(F.col("pd").desc_nulls_first(), F.col("income_segment").asc_nulls_first()))


def segment_ead(applications: DataFrame, by: str = DEFAULT_SEGMENT) -> DataFrame:
    """Mean loan (whole units) of every segment, without a size threshold."""
    return (segment_stats(applications, by)
            .select(F.col("segment").alias("income_segment"), rnd("_mean_credit", 0).alias("avg_exposure"))
            .orderBy(F.col("income_segment").asc_nulls_first()))


def _large_segments(applications: DataFrame, by: str, size_above: int) -> DataFrame:
    # The published report joins PD to EAD on the segment, which drops a NULL segment.
    return (segment_stats(applications, by)
            .where((F.col("total_customers") > size_above) & F.col("segment").isNotNull())
            .select("segment", "total_customers",
                    rnd("_mean_target", 4).alias("pd"),
                    rnd("_mean_credit", 0).alias("ead")))


def segment_pd_ead(applications: DataFrame, by: str = DEFAULT_SEGMENT,
                   size_above: int = MIN_SEGMENT_SIZE) -> DataFrame:
    """PD beside EAD for each large non-NULL segment, by PD descending."""
    s = _large_segments(applications, by, size_above)
    return (s.select(F.col("segment").alias("income_segment"), "total_customers",
                     F.col("pd").alias("probability_of_default"),
                     F.col("ead").alias("exposure_at_default"))
            .orderBy(F.col("probability_of_default").desc_nulls_first(), "income_segment"))


def _el_columns(lgd: float):
    pd_dec = F.col("pd").cast("decimal(10,4)")
    ead_dec = F.col("ead").cast("decimal(20,0)")
    lgd_dec = F.lit(str(lgd)).cast("decimal(6,4)")
    per_customer = F.round(pd_dec * lgd_dec * ead_dec, 0)
    return pd_dec, per_customer


def segment_expected_loss(applications: DataFrame, by: str = DEFAULT_SEGMENT, lgd: float = DEFAULT_LGD,
                          size_above: int = MIN_SEGMENT_SIZE) -> DataFrame:
    """PD %, EAD, EL per customer and segment total for large segments, largest total first."""
    pd_dec, per_customer = _el_columns(lgd)
    s = _large_segments(applications, by, size_above)
    return (s.select(
        F.col("segment").alias("income_segment"), "total_customers",
        round_decimal(pd_dec * F.lit(100), 2).alias("pd_pct"),
        F.col("ead").alias("exposure_at_default"),
        per_customer.cast("double").alias("expected_loss_per_customer"),
        (per_customer * F.col("total_customers").cast("decimal(20,0)")).cast("double")
        .alias("total_segment_expected_loss"))
        .orderBy(F.col("total_segment_expected_loss").desc_nulls_first(), "income_segment"))


def segment_expected_loss_by_dimension(applications: DataFrame,
                                       dimensions: Sequence[tuple[str, str]] = EL_DIMENSIONS,
                                       lgd: float = DEFAULT_LGD,
                                       size_above: int = MIN_SEGMENT_SIZE) -> DataFrame:
    """Segment expected loss for each applicant dimension, in one pass over the applications.

    The rows are grouped by all dimensions at once as grouping sets, so the
    table is read and partially aggregated once however many dimensions
    there are.
    """
    names = [name for name, _ in dimensions]
    cols = [F.col(src).alias(name) for name, src in dimensions]
    grouped = (applications.select(*cols, "target", "amt_credit")
               .groupingSets([[F.col(n)] for n in names], *[F.col(n) for n in names])
               .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("total_customers"),
                    F.avg("target").alias("_mean_target"), F.avg("amt_credit").alias("_mean_credit")))
    width = len(names)
    dim_name = None
    segment = None
    for i, n in enumerate(names):
        # grouping_id sets a bit for every rolled-up column; exactly one column is kept per set.
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        dim_name = (F.when(F.col("_gid") == gid, F.lit(n)) if dim_name is None
                    else dim_name.when(F.col("_gid") == gid, F.lit(n)))
        segment = (F.when(F.col("_gid") == gid, F.col(n)) if segment is None
                   else segment.when(F.col("_gid") == gid, F.col(n)))
    s = (grouped.select(dim_name.alias("dimension"), segment.alias("segment"), "total_customers",
                        rnd("_mean_target", 4).alias("pd"), rnd("_mean_credit", 0).alias("ead"))
         .where((F.col("total_customers") > size_above) & F.col("segment").isNotNull()))
    _, per_customer = _el_columns(lgd)
    return (s.select("dimension", "segment", "total_customers", "pd",
                     F.col("ead").alias("exposure_at_default"),
                     per_customer.cast("double").alias("expected_loss_per_customer"),
                     (per_customer * F.col("total_customers").cast("decimal(20,0)")).cast("double")
                     .alias("total_segment_expected_loss"))
            .orderBy("dimension", F.col("total_segment_expected_loss").desc(), "segment"))


def _segment_sql(column: str) -> str:
    return f"""
SELECT {column} AS segment, count(*) AS total_customers, sum(TARGET) AS total_defaults,
       {R('avg(TARGET)', 4)} AS pd, {R('avg(AMT_CREDIT)', 0)} AS ead
FROM loan_applications GROUP BY {column}"""


# Reference SQL (DuckDB over the raw tables) for the segment reports.
SEGMENT_PD_SQL = f"""
SELECT segment AS income_segment, total_customers::BIGINT AS total_customers,
       total_defaults::BIGINT AS total_defaults, pd
FROM ({_segment_sql('NAME_INCOME_TYPE')}) WHERE total_customers > {MIN_SEGMENT_SIZE}"""

SEGMENT_EAD_SQL = f"""
SELECT segment AS income_segment, ead AS avg_exposure FROM ({_segment_sql('NAME_INCOME_TYPE')})"""

SEGMENT_PD_EAD_SQL = f"""
SELECT segment AS income_segment, total_customers::BIGINT AS total_customers,
       pd AS probability_of_default, ead AS exposure_at_default
FROM ({_segment_sql('NAME_INCOME_TYPE')})
WHERE total_customers > {MIN_SEGMENT_SIZE} AND segment IS NOT NULL"""

SEGMENT_EXPECTED_LOSS_SQL = f"""
SELECT segment AS income_segment, total_customers::BIGINT AS total_customers,
       round(pd::DECIMAL(10,4) * 100, 2)::DOUBLE AS pd_pct, ead AS exposure_at_default,
       round(pd::DECIMAL(10,4) * 0.45::DECIMAL(6,4) * ead::DECIMAL(20,0), 0)::DOUBLE
         AS expected_loss_per_customer,
       (round(pd::DECIMAL(10,4) * 0.45::DECIMAL(6,4) * ead::DECIMAL(20,0), 0) * total_customers)::DOUBLE
         AS total_segment_expected_loss
FROM ({_segment_sql('NAME_INCOME_TYPE')})
WHERE total_customers > {MIN_SEGMENT_SIZE} AND segment IS NOT NULL"""

SEGMENT_EXPECTED_LOSS_BY_DIMENSION_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS dimension, segment, total_customers::BIGINT AS total_customers, pd,
       ead AS exposure_at_default,
       round(pd::DECIMAL(10,4) * 0.45::DECIMAL(6,4) * ead::DECIMAL(20,0), 0)::DOUBLE
         AS expected_loss_per_customer,
       (round(pd::DECIMAL(10,4) * 0.45::DECIMAL(6,4) * ead::DECIMAL(20,0), 0) * total_customers)::DOUBLE
         AS total_segment_expected_loss
FROM ({_segment_sql(src)}) WHERE total_customers > {MIN_SEGMENT_SIZE} AND segment IS NOT NULL"""
                                                    for name, src in EL_DIMENSIONS)


def refusal_rate_by_segment(prior: DataFrame, applications: DataFrame) -> DataFrame:
    """Share of earlier applications refused, per applicant income segment and earlier contract type.

    Earlier applications are first reduced to (applicant, contract type), so
    an applicant with many earlier applications reaches the join as a few
    rows; applicants missing from the applications get a NULL segment.
    Refusals are rows whose status is exactly 'Refused'.
    """
    per_applicant = (prior.groupBy(F.col("sk_id_curr").cast("bigint").alias("sk_id_curr"),
                                   F.col("name_contract_type").alias("prior_contract_type"))
                     .agg(F.count(F.lit(1)).alias("_apps"),
                          F.count_if(F.col("name_contract_status") == "Refused").alias("_refused")))
    segs = applications.select(F.col("sk_id_curr").cast("bigint").alias("sk_id_curr"),
                               F.col("name_income_type").alias("income_segment"))
    g = (per_applicant.join(segs, "sk_id_curr", "left")
         .groupBy("income_segment", "prior_contract_type")
         .agg(F.sum("_apps").cast("bigint").alias("prior_applications"),
              F.sum("_refused").cast("bigint").alias("refusals")))
    return (g.select("income_segment", "prior_contract_type", "prior_applications", "refusals",
                     rnd(F.try_divide(F.col("refusals").cast("double") * F.lit(100.0),
                                      F.col("prior_applications").cast("double")), 2).alias("refusal_pct"))
            .orderBy(F.col("income_segment").asc_nulls_first(), F.col("prior_contract_type").asc_nulls_first()))


REFUSAL_RATE_BY_SEGMENT_SQL = f"""
SELECT a.NAME_INCOME_TYPE AS income_segment, p.NAME_CONTRACT_TYPE AS prior_contract_type,
       count(*)::BIGINT AS prior_applications,
       count(*) FILTER (WHERE p.NAME_CONTRACT_STATUS = 'Refused')::BIGINT AS refusals,
       {R("100.0 * count(*) FILTER (WHERE p.NAME_CONTRACT_STATUS = 'Refused') / count(*)", 2)} AS refusal_pct
FROM prior_applications p LEFT JOIN loan_applications a ON p.SK_ID_CURR = a.SK_ID_CURR
GROUP BY 1, 2"""
