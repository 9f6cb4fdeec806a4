"""How far errors in the extracts distort the risk profile."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.profile import PROFILE_COLUMNS, RISK_SUMMARY_SQL, risk_summary
from riskloom.operators.quality import BUREAU_STATUSES, PRIOR_STATUSES
from riskloom.sources.tables import LendingTables


def _plain(text: Column) -> Column:
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def standard_status(status: str, standard: tuple[str, ...]) -> Column:
    """The standard spelling of a status that differs from it only in letter case or spaces around it."""
    repaired = F.col(status)
    for name in standard:
        repaired = F.when(_plain(F.col(status)) == _plain(F.lit(name)), F.lit(name)).otherwise(repaired)
    return repaired


def cleaned_tables(tables: LendingTables) -> LendingTables:
    """The tables with standard statuses and without wholly equal rows."""
    return LendingTables(
        tables.applications.dropDuplicates(),
        tables.bureau.withColumn("credit_active", standard_status("credit_active", BUREAU_STATUSES)).dropDuplicates(),
        tables.prior.withColumn("name_contract_status", standard_status("name_contract_status", PRIOR_STATUSES)).dropDuplicates(),
        tables.payments.dropDuplicates())


def data_quality_impact(delivered: DataFrame, tables: LendingTables) -> DataFrame:
    """For every profile column, the applicants whose value changes once the extracts are cleaned, and both totals.

    ``delivered`` is the profile of ``tables`` as they are.
    """
    cleaned = risk_summary(cleaned_tables(tables))
    columns = [c for c in PROFILE_COLUMNS if c != "customer_id"]
    texts = {c for c, kind in cleaned.dtypes if kind == "string"}
    both = delivered.select("customer_id", *[F.col(c).alias(f"old_{c}") for c in columns]).join(
        cleaned.select("customer_id", *[F.col(c).alias(f"new_{c}") for c in columns]), "customer_id", "full")

    def total(side: str, column: str) -> Column:
        value = F.lit(None) if column in texts else F.sum(F.col(f"{side}_{column}").cast("double"))
        return value.cast("double")

    figures = both.agg(*[F.struct(F.lit(c).alias("profile_column"), F.count_if(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))).alias("customers_changed"),
                                  total("old", c).alias("total_delivered"), total("new", c).alias("total_cleaned")).alias(c) for c in columns])
    return figures.select(F.explode(F.array(*columns)).alias("row")).select("row.*")


def _status_sql(column: str, standard: tuple[str, ...]) -> str:
    cases = " ".join(f"WHEN lower(trim({column})) = '{s.lower()}' THEN '{s}'" for s in standard)
    return f"SELECT DISTINCT * REPLACE (CASE {cases} ELSE {column} END AS {column})"


_TEXTS = ("gender", "education", "income_type", "family_status", "loan_type", "age_group", "risk_tier")


def _impact(column: str) -> str:
    total = "NULL::DOUBLE" if column in _TEXTS else "sum({}." + column + ")::DOUBLE"
    return (f"SELECT '{column}' AS profile_column, count(*) FILTER (WHERE a.{column} IS DISTINCT FROM b.{column})::BIGINT AS customers_changed, "
            f"{total.format('a')} AS total_delivered, {total.format('b')} AS total_cleaned FROM delivered a JOIN cleaned b USING (customer_id)")


_CLEANED = RISK_SUMMARY_SQL
for _table in ("bureau_credits", "prior_applications", "installment_payments"):
    _CLEANED = _CLEANED.replace(f"FROM {_table}", f"FROM clean_{_table}")

DATA_QUALITY_IMPACT_SQL = f"""
WITH clean_bureau_credits AS ({_status_sql('CREDIT_ACTIVE', BUREAU_STATUSES)} FROM bureau_credits),
clean_prior_applications AS ({_status_sql('NAME_CONTRACT_STATUS', PRIOR_STATUSES)} FROM prior_applications),
clean_installment_payments AS (SELECT DISTINCT * FROM installment_payments),
delivered AS MATERIALIZED ({RISK_SUMMARY_SQL}), cleaned AS MATERIALIZED ({_CLEANED})
{' UNION ALL '.join(_impact(c) for c in PROFILE_COLUMNS if c != 'customer_id')}"""
