"""Hand-made cases that pin down rounding, banding, tiers, buckets and segment thresholds."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import make_tables
from riskloom.functions.numeric import rnd
from riskloom.operators import features, profile, segments, trend


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_rounding_uses_fifteen_significant_digits(spark):
    df = spark.createDataFrame([(12.499999999999998,), (1.005,), (-2.5,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(rnd("x", 0).alias("r0")).collect()]
    assert got[:4] == [13.0, 1.0, -3.0, None]
    assert got[4] is None
    assert [r[0] for r in df.select(rnd("x", 2)).collect()][1] == 1.01


def test_profile_edge_rows(spark):
    apps = [
        # Pensioner placeholder, exact 30th birthday minus a day, zero income.
        {"sk_id_curr": 1, "days_employed": 365243, "days_birth": -10949, "amt_income_total": 0.0},
        # DTI 5.004 rounds to 5.0, which is not above 5; unknown birth lands in 60+.
        {"sk_id_curr": 2, "amt_credit": 500400.0, "amt_income_total": 100000.0, "days_birth": None},
        # 18 payments, one late: EL 1/18 * 0.45 * 500 = 12.4999... counts as 12.5 and rounds to 13.
        {"sk_id_curr": 3, "amt_credit": 500.0},
    ]
    pay = [{"sk_id_prev": 9, "sk_id_curr": 3, "days_instalment": -100.0 - i,
            "days_entry_payment": (-100.0 - i) + (1.0 if i == 0 else 0.0), "amt_payment": 10.0} for i in range(18)]
    # A never-paid installment is not a payment and not late.
    pay.append({"sk_id_prev": 9, "sk_id_curr": 3, "days_instalment": -50.0, "days_entry_payment": None})
    t = make_tables(spark, apps, pay=pay)
    p = {r.customer_id: r for r in profile.risk_summary(t).collect()}
    assert p[1].years_employed == 0 and p[1].age_years == 29 and p[1].age_group == "Under 30"
    assert p[1].debt_to_income_ratio is None and p[1].risk_tier == "Low Risk"
    assert p[2].debt_to_income_ratio == 5.0 and p[2].risk_tier == "Medium Risk"
    assert p[2].age_group == "60+" and p[2].age_years is None
    assert p[3].total_installments == 18 and p[3].late_payments == 1
    assert p[3].expected_loss == 13.0 and p[3].late_payment_rate_pct == 6.0
    # No payments: counts are 0 but the rate and EL stay NULL.
    assert p[1].total_installments == 0 and p[1].expected_loss is None and p[1].late_payment_rate_pct is None


def test_child_features_count_rows_and_exact_text(spark):
    apps = [{"sk_id_curr": 1}]
    prior = [{"sk_id_prev": 7, "sk_id_curr": 1, "name_contract_status": "Refused", "amt_credit": 100.0}] * 3
    prior += [{"sk_id_prev": 8, "sk_id_curr": 1, "name_contract_status": "Refused ", "amt_credit": None}]
    bureau = [{"sk_id_curr": 1, "sk_id_bureau": 1, "credit_active": "Active", "credit_day_overdue": 3},
              {"sk_id_curr": 1, "sk_id_bureau": 2, "credit_active": "active", "credit_day_overdue": 0},
              {"sk_id_curr": 5, "sk_id_bureau": 3, "credit_active": "Active", "credit_day_overdue": 0}]
    t = make_tables(spark, apps, bureau=bureau, prior=prior)
    pf = _one(features.previous_application_features(t.prior))
    assert (pf.num_prev_applications, pf.num_refusals, pf.avg_prev_credit) == (2, 3, 100.0)
    bf = {r.sk_id_curr: r for r in features.bureau_features(t.bureau).collect()}
    assert bf[1].active_credits == 1 and bf[1].avg_days_overdue == 1.5 and bf[1].total_bureau_exposure is None
    assert 5 in bf  # keys without an applicant still get a summary


def test_month_buckets_round_half_to_even(spark):
    days = [-29.0, -30.0, -45.0, -75.0, -1799.0, -1800.0, -1801.0, 45.0]
    pay = [{"sk_id_prev": 1, "sk_id_curr": 1, "days_instalment": d, "days_entry_payment": d + 1} for d in days]
    t = make_tables(spark, [{"sk_id_curr": 1}], pay=pay)
    got = {r.month_bucket: r.total_payments for r in trend.payment_trend(t.payments).collect()}
    assert got == {1: 1, 2: 3, 60: 2}


def test_segment_threshold_and_contract_example(spark):
    apps = [{"sk_id_curr": i, "name_income_type": "Working", "target": 1 if i < 50 else 0,
             "amt_credit": 100000.5} for i in range(501)]
    apps += [{"sk_id_curr": 1000 + i, "name_income_type": "Pensioner"} for i in range(500)]
    apps += [{"sk_id_curr": 5000 + i, "name_income_type": None} for i in range(501)]
    t = make_tables(spark, apps)
    el = segments.segment_expected_loss(t.applications).collect()
    assert len(el) == 1
    r = el[0]
    assert (r.income_segment, r.total_customers, r.pd_pct, r.exposure_at_default) == ("Working", 501, 9.98, 100001.0)
    assert (r.expected_loss_per_customer, r.total_segment_expected_loss) == (4491.0, 2249991.0)
    pd_rows = {r.income_segment for r in segments.segment_pd(t.applications).collect()}
    assert pd_rows == {"Working", None}


def test_repartitioning_changes_no_result(spark, sf001):
    from riskloom.sources.tables import LendingTables, read_lending_tables
    t = read_lending_tables(spark, sf001)
    shuffled = LendingTables(*(df.repartition(13) for df in (t.applications, t.bureau, t.prior, t.payments)))
    a = profile.risk_summary(t)
    b = profile.risk_summary(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("late_payments") > F.col("total_installments")).count() == 0


# Worked profile cases: (id, days_birth, days_employed, credit, income, overdue days per bureau row,
# refused rows, (late, paid)) -> (age, age_group, years, DTI, late %, tier, EL).
PROFILE_CASES = [
    (1, -10949, -364, 300000, 100000, None, None, None, (29, "Under 30", 0, 3.00, None, "Low Risk", None)),
    (2, -10950, 365243, 500400, 100000, None, None, (0, 2), (30, "30-44", 0, 5.00, 0.0, "Medium Risk", 0.0)),
    (3, -16424, -365, 500500, 100000, None, None, None, (44, "30-44", 1, 5.01, None, "High Risk", None)),
    (4, -16425, None, 500, 0, None, None, (1, 18), (45, "45-59", None, None, 6.0, "Low Risk", 13.0)),
    (5, -21899, -3650, 100000, 100000, (60, 0), 2, (5, 8), (59, "45-59", 10, 1.00, 63.0, "Medium Risk", 28125.0)),
    (6, -21900, -3650, 100000, 100000, (61, 0), None, None, (60, "60+", 10, 1.00, None, "High Risk", None)),
    (7, None, -3650, 100000, 100000, None, 3, None, (None, "60+", 10, 1.00, None, "High Risk", None)),
    (8, -14600, -3650, 100000, 100000, None, None, (6, 8), (40, "30-44", 10, 1.00, 75.0, "High Risk", 33750.0)),
    (9, -14600, -3650, 100000, 100000, (10, 0), 0, (2, 16), (40, "30-44", 10, 1.00, 13.0, "Low Risk", 5625.0)),
    (10, -14600, -3650, 100000, 100000, (11, 0), None, None, (40, "30-44", 10, 1.00, None, "Medium Risk", None)),
    (11, -14600, -3650, 100000, 100000, None, 1, None, (40, "30-44", 10, 1.00, None, "Medium Risk", None)),
    (12, -14600, -3650, 100000, 100000, None, None, (3, 3), (40, "30-44", 10, 1.00, 100.0, "Medium Risk", 45000.0)),
]


def test_worked_profile_cases(spark):
    apps, bureau, prior, pay = [], [], [], []
    for cid, birth, employed, credit, income, overdue, refused, paid, _ in PROFILE_CASES:
        apps.append({"sk_id_curr": cid, "days_birth": birth, "days_employed": employed,
                     "amt_credit": float(credit), "amt_income_total": float(income)})
        for j, days in enumerate(overdue or ()):
            bureau.append({"sk_id_curr": cid, "sk_id_bureau": cid * 10 + j, "credit_day_overdue": days})
        if refused is not None:
            for j in range(max(refused, 1)):
                status = "Refused" if j < refused else "Approved"
                prior.append({"sk_id_curr": cid, "sk_id_prev": cid * 10 + j, "name_contract_status": status})
        if paid:
            late, total = paid
            for j in range(total):
                due = -200.0 - j
                pay.append({"sk_id_curr": cid, "sk_id_prev": cid, "days_instalment": due,
                            "days_entry_payment": due + (3.0 if j < late else 0.0), "amt_payment": 1.0})
    # A payment without a paid day and an orphan child row change nothing.
    pay.append({"sk_id_curr": 8, "sk_id_prev": 8, "days_instalment": -5.0, "days_entry_payment": None})
    bureau.append({"sk_id_curr": 999, "sk_id_bureau": 1, "credit_day_overdue": 500})
    t = make_tables(spark, apps, bureau=bureau, prior=prior, pay=pay)
    got = {r.customer_id: r for r in profile.risk_summary(t).collect()}
    assert set(got) == {c[0] for c in PROFILE_CASES}
    for cid, *_, expected in PROFILE_CASES:
        r = got[cid]
        assert (r.age_years, r.age_group, r.years_employed, r.debt_to_income_ratio, r.late_payment_rate_pct,
                r.risk_tier, r.expected_loss) == expected, cid


def test_month_buckets_in_both_readings(spark):
    days = [-29, -30, -44, -45, -75, -76, -105, -1785, -1800, -1801, 45]
    as_double = [None, 1, 1, 2, 2, 3, 4, 60, 60, None, 2]
    as_whole = [None, 1, 1, 1, 2, 2, 3, 59, 60, 60, 1]
    for mode, expected in (("half_even", as_double), ("floor", as_whole)):
        for d, bucket in zip(days, expected):
            pay = [{"sk_id_prev": 1, "sk_id_curr": 1, "days_instalment": float(d), "days_entry_payment": float(d)}]
            t = make_tables(spark, [{"sk_id_curr": 1}], pay=pay)
            got = [r.month_bucket for r in trend.payment_trend(t.payments, mode=mode).collect()]
            assert got == ([] if bucket is None else [bucket]), (mode, d)
