"""Small hand-made lending tables for edge-case tests (all rows are invented)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from riskloom.sources.staging import STAGING_TYPES
from riskloom.sources.tables import APPLICATIONS, BUREAU, PAYMENTS, PRIOR, LendingTables

_APP_DEFAULTS = {"target": 0, "name_contract_type": "Cash loans", "code_gender": "F", "flag_own_car": "N",
                 "cnt_children": 0, "amt_income_total": 100000.0, "amt_credit": 200000.0, "amt_annuity": 10000.0,
                 "name_income_type": "Working", "name_education_type": "Higher education",
                 "name_family_status": "Married", "days_birth": -12000, "days_employed": -2000,
                 "region_rating_client": 2}


def _frame(spark: SparkSession, table: str, rows: list[dict], defaults: dict | None = None):
    types = STAGING_TYPES[table]
    schema = ", ".join(f"{c.upper()} {t}" for c, t in types)
    data = [tuple({**(defaults or {}), **r}.get(c) for c, _ in types) for r in rows]
    return spark.createDataFrame(data, schema)


def make_tables(spark: SparkSession, apps: list[dict], bureau: list[dict] = (), prior: list[dict] = (),
                pay: list[dict] = ()) -> LendingTables:
    return LendingTables(
        applications=_frame(spark, APPLICATIONS, list(apps), _APP_DEFAULTS),
        bureau=_frame(spark, BUREAU, list(bureau), {"credit_active": "Closed", "credit_day_overdue": 0}),
        prior=_frame(spark, PRIOR, list(prior), {"name_contract_status": "Approved"}),
        payments=_frame(spark, PAYMENTS, list(pay), {"num_instalment_number": 1}),
    )
