"""Reports on a few made-up applicants, with every expected figure worked out by hand."""

from __future__ import annotations

import pytest

from builders import make_tables
from riskloom.functions import ordering
from riskloom.operators import history, quality, reports, scoring, trend


def _values(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def profile(spark):
    rows = [("High Risk", "Working", "30-44", 1, 300.0, 1000.0), ("High Risk", "Working", "30-44", 0, 100.0, 2000.0),
            ("Low Risk", "Pensioner", "60+", 0, None, 500.0), ("Low Risk", None, "60+", 1, 100.0, 1500.0)]
    return spark.createDataFrame(rows, "risk_tier string, income_type string, age_group string, defaulted int, "
                                       "expected_loss double, loan_amount double")


def test_cohort_pivot(profile):
    got = {r.row_value: r for r in reports.cohort_pivot(profile, rows=("income_type",)).collect()}
    assert set(got) == {None, "Pensioner", "Working"}
    assert {k: (r.customers, r.high_risk_default_pct, r.low_risk_default_pct, r.all_default_pct) for k, r in got.items()} == {
        None: (1, None, 100.0, 100.0), "Pensioner": (1, None, 0.0, 0.0), "Working": (2, 50.0, None, 50.0)}


def test_decomposition_tree(profile):
    assert _values(reports.decomposition_tree(profile, path=("risk_tier", "income_type"))) == [
        (0, None, None, 4, 500.0, None),
        (1, "High Risk", None, 2, 400.0, 80.0),
        (1, "Low Risk", None, 2, 100.0, 20.0),
        (2, "High Risk", "Working", 2, 400.0, 100.0),
        (2, "Low Risk", None, 1, 100.0, 100.0),
        (2, "Low Risk", "Pensioner", 1, 0.0, 0.0)]


def test_expected_loss_cube(profile):
    assert _values(reports.expected_loss_cube(profile, dims=("risk_tier", "age_group"))) == [
        (0, "High Risk", "30-44", 2, 1, 50.0, 400.0),
        (0, "Low Risk", "60+", 2, 1, 50.0, 100.0),
        (1, "High Risk", None, 2, 1, 50.0, 400.0),
        (1, "Low Risk", None, 2, 1, 50.0, 100.0),
        (2, None, "30-44", 2, 1, 50.0, 400.0),
        (2, None, "60+", 2, 1, 50.0, 100.0),
        (3, None, None, 4, 2, 50.0, 500.0)]


def test_slice_portfolio(profile):
    assert _values(reports.slice_portfolio(profile, {"income_type": ("Working",), "age_group": ()})) == [(2, 1, 50.0, 3000.0, 400.0)]
    assert _values(reports.slice_portfolio(profile, {"income_type": ("Student",)})) == [(0, 0, None, 0.0, 0.0)]


def test_cohort_reconciliation(spark):
    schema = "segment string, customers long, defaults long"
    left = spark.createDataFrame([("A", 10, 1), ("B", 5, 0), (None, 3, 1), ("D", 1, 1)], schema)
    right = spark.createDataFrame([("A", 10, 1), ("B", 5, 1), (None, 3, 1), ("C", 2, 0)], schema)
    got = {r.segment: r.status for r in reports.cohort_reconciliation(left, right).collect()}
    assert got == {None: "match", "A": "match", "B": "mismatch", "C": "right_only", "D": "left_only"}


def test_sorted_and_limited_reports(profile):
    by_loss = ordering.sort_report(profile, "expected_loss", descending=True, tie_break="loan_amount")
    assert [r.loan_amount for r in by_loss.collect()] == [500.0, 1000.0, 1500.0, 2000.0]
    assert [r.loan_amount for r in ordering.limit_rows(profile, 2, "loan_amount").collect()] == [500.0, 1000.0]


def test_rolling_late_rate_skips_missing_buckets(spark):
    rates = spark.createDataFrame([(1, 10.0), (2, 20.0), (4, 40.0)], "month_bucket int, late_rate_pct double")
    assert _values(trend.rolling_late_rate(rates)) == [(1, 10.0, 15.0), (2, 20.0, 30.0), (4, 40.0, 40.0)]


def test_scorecards(spark):
    schema = ("customer_id long, risk_tier string, defaulted int, late_payment_rate_pct double, num_refusals long, "
              "debt_to_income_ratio double, avg_days_overdue double, total_bureau_exposure double, annual_income double, "
              "active_credits long, years_employed int")
    people = spark.createDataFrame([(1, "High Risk", 1, 50.0, 1, 2.5, 30.0, 250000.0, 100000.0, 2, 4),
                                    (2, "Low Risk", 0, *[None] * 8)], schema)
    assert sorted(_values(scoring.weighted_risk_score(people))) == [(1, 40.25), (2, 0.0)]
    assert sorted(_values(scoring.five_c_scorecard(people))) == [(1, 7.0, 10.0, 10.0, 8.0, 12.0, 47.0), (2, *[0.0] * 6)]
    assert _values(scoring.five_c_profile(scoring.five_c_scores(people))) == [
        ("All", 2, 3.5, 5.0, 5.0, 4.0, 6.0, "Conditions"),
        ("High Risk", 1, 7.0, 10.0, 10.0, 8.0, 12.0, "Conditions"),
        ("Low Risk", 1, 0.0, 0.0, 0.0, 0.0, 0.0, "Character")]


def test_quality_checks_and_orphans(spark):
    apps = [{"sk_id_curr": 1, "days_employed": 365243, "amt_income_total": 0.0, "days_birth": None, "name_income_type": None}]
    credit = {"sk_id_curr": 1, "sk_id_bureau": 1}
    bureau = [credit, credit, {"sk_id_curr": 9, "sk_id_bureau": 2, "credit_active": "active"}, {"sk_id_curr": 9, "sk_id_bureau": 3}]
    t = make_tables(spark, apps, bureau=bureau, pay=[{"sk_id_curr": 8, "sk_id_prev": 1, "days_instalment": -10.0}])
    got = {(r.table_name, r.check): r.violations for r in quality.staging_quality_checks(t).collect()}
    assert len(got) == 13 and {k: n for k, n in got.items() if n} == {
        ("loan_applications", "employment_placeholder"): 1, ("loan_applications", "zero_income"): 1,
        ("loan_applications", "null_birth"): 1, ("loan_applications", "null_income_type"): 1,
        ("bureau_credits", "orphan_rows"): 2, ("bureau_credits", "repeated_rows"): 1, ("bureau_credits", "status_variants"): 1,
        ("installment_payments", "orphan_rows"): 1, ("installment_payments", "undated_rows"): 1}
    orphans = {"bureau_credits": quality.orphan_rows(t.bureau, t.applications), "installment_payments": quality.orphan_rows(t.payments, t.applications)}
    assert _values(quality.orphan_child_rows(orphans)) == [("bureau_credits", 9, 2), ("installment_payments", 8, 1)]


def test_history_at_decision_with_repeats_and_gaps(spark):
    def asked(key, who, day, status="Approved"):
        return {"sk_id_prev": key, "sk_id_curr": who, "days_decision": day, "name_contract_status": status}

    def paid(due, day, who=1):
        return {"sk_id_prev": 10, "sk_id_curr": who, "days_instalment": due, "days_entry_payment": day}

    prior = [asked(10, 1, -90, "Refused"), asked(10, 1, -90, "Refused"), asked(11, 1, -50, None), asked(12, 1, -50), asked(13, 1, 0),
             asked(14, 1, None), asked(15, None, -50), asked(16, 2, -50)]
    bureau = [{"sk_id_curr": who, "sk_id_bureau": 1, "days_credit": day} for who, day in ((1, -91), (1, -91), (1, -50), (1, None), (None, -91))]
    pay = [paid(-60.0, -60.0), paid(-60.0, -55.5), paid(-60.0, -50.0), paid(None, -70.0), paid(-60.0, None), paid(-5.0, -0.0), paid(-60.0, -55.0, None)]
    t = make_tables(spark, [], bureau=bureau, prior=prior, pay=pay)
    assert sorted(_values(history.history_at_decision(t.bureau, t.prior, t.payments))) == [
        (10, 1, -90, 1, 0, 0, 2, 0, 0), (11, 1, -50, None, 1, 2, 2, 2, 1), (12, 1, -50, 0, 1, 2, 2, 2, 1), (13, 1, 0, 0, 3, 2, 3, 3, 2),
        (14, 1, None, 0, *[None] * 5), (15, None, -50, 0, *[None] * 5), (16, 2, -50, 0, 0, 0, 0, 0, 0)]
