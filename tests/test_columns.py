"""Hand-made cases for the column-rule tables: each rule alone must agree with the profile's column."""

from __future__ import annotations

from builders import make_tables
from riskloom.operators import columns, profile


def test_column_tables_on_edge_rows(spark):
    apps = [
        # Placeholder employment offset, one day short of 30 years, zero income.
        {"sk_id_curr": 1, "days_employed": 365243, "days_birth": -10949, "amt_income_total": 0.0},
        # Unknown birth day; DTI 5.004 rounds to 5.0.
        {"sk_id_curr": 2, "amt_credit": 500400.0, "amt_income_total": 100000.0, "days_birth": None},
        {"sk_id_curr": 3, "amt_credit": 500.0, "days_employed": -731},
    ]
    pay = [
        # Paid on the due day: on time.  Paid a day late: late.  Never paid: not a payment.
        {"sk_id_prev": 9, "sk_id_curr": 3, "days_instalment": -100.0, "days_entry_payment": -100.0},
        {"sk_id_prev": 9, "sk_id_curr": 3, "days_instalment": -70.0, "days_entry_payment": -69.0},
        {"sk_id_prev": 9, "sk_id_curr": 3, "days_instalment": -40.0, "days_entry_payment": None},
        # Due 29 days back: dated, but inside the first month, so outside the horizon.
        {"sk_id_prev": 9, "sk_id_curr": 3, "days_instalment": -29.0, "days_entry_payment": -29.0},
        # A key with no application still has its rows flagged.
        {"sk_id_prev": 8, "sk_id_curr": 99, "days_instalment": -30.0, "days_entry_payment": -20.0},
    ]
    t = make_tables(spark, apps, pay=pay)

    flagged = columns.late_payment_flags(t.payments).collect()
    flags = sorted((r.SK_ID_CURR, r.DAYS_INSTALMENT, r.is_late) for r in flagged)
    assert flags == [(3, -100.0, 0), (3, -70.0, 1), (3, -29.0, 0), (99, -30.0, 1)]
    horizon = sorted(r.DAYS_INSTALMENT for r in columns.horizon_payments(t.payments).collect())
    assert horizon == [-100.0, -70.0, -30.0]

    tenure = {r.customer_id: r.years_employed for r in columns.employment_tenures(t.applications).collect()}
    assert tenure[1] == 0 and tenure[3] == 2
    dti = {r.customer_id: r.debt_to_income_ratio for r in columns.debt_to_income_ratios(t.applications).collect()}
    assert dti[1] is None and dti[2] == 5.0
    groups = {r.customer_id: (r.age_years, r.age_group) for r in columns.applicant_age_groups(t.applications).collect()}
    assert groups[1] == (29, "Under 30") and groups[2] == (None, "60+")

    rates = {r.customer_id: r for r in columns.late_payment_rates(t.applications, t.payments).collect()}
    assert set(rates) == {1, 2, 3}
    assert (rates[3].total_installments, rates[3].late_payments, rates[3].late_payment_rate_pct) == (3, 1, 33.0)
    assert (rates[1].total_installments, rates[1].late_payment_rate_pct) == (0, None)
    losses = {r.customer_id: r.expected_loss
              for r in columns.customer_expected_losses(t.applications, t.payments).collect()}
    # 1/3 x 0.45 x 500 = 75.
    assert losses[3] == 75.0 and losses[1] is None

    built = profile.risk_summary(t)
    p = {r.customer_id: r for r in built.collect()}
    tiers = {r.customer_id: r.risk_tier for r in columns.risk_tiers(built).collect()}
    assert tiers == {k: v.risk_tier for k, v in p.items()}
    for k in (1, 2, 3):
        assert p[k].expected_loss == losses[k] and p[k].late_payment_rate_pct == rates[k].late_payment_rate_pct
        assert p[k].years_employed == tenure[k] and p[k].debt_to_income_ratio == dti[k]
