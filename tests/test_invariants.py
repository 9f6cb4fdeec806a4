"""Laws the reports must keep, and accuracy of the approximate and fitted operators."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import ranking, reports, scoring, stress
from riskloom.plans import folder_jobs as jobs


@pytest.fixture(scope="module")
def profile(spark, sf001):
    return jobs.profile_table(spark, sf001)


def test_shares_and_totals_reconcile(spark, sf001, profile):
    n = profile.count()
    tiers = reports.risk_tier_distribution(profile).collect()
    assert sum(r.customers for r in tiers) == n
    assert abs(sum(r.share_pct for r in tiers) - 100) < 0.05
    total_el = reports.portfolio_kpis(profile).first().total_expected_loss
    for dim_rows in ("income_type", "risk_tier", "age_group"):
        part = reports.expected_loss_breakdown(profile).where(F.col("dimension") == dim_rows).collect()
        assert sum(r.customers for r in part) == n
        assert sum(r.total_expected_loss for r in part) == total_el
    tree = reports.decomposition_tree(profile).collect()
    by_level = {}
    for r in tree:
        by_level.setdefault(r.level, 0.0)
        by_level[r.level] += r.total_expected_loss
    assert len(set(by_level.values())) == 1


def test_trend_slices_sum_to_trend(spark, sf001):
    whole = {r.month_bucket: r.total_payments for r in jobs.payment_trend(spark, sf001).collect()}
    for sliced in (jobs.payment_trend_by_segment(spark, sf001), jobs.payment_trend_by_risk_tier(spark, sf001)):
        summed = {r.month_bucket: r.n for r in sliced.groupBy("month_bucket").agg(F.sum("total_payments").alias("n"))
                  .collect()}
        assert summed == whole


def test_stress_is_monotone_and_base_equals_model(spark, sf001, profile):
    apps = jobs.tables(spark, sf001).applications
    grid = {(r.pd_multiplier, r.lgd): r.portfolio_expected_loss for r in stress.stress_grid(profile, apps).collect()}
    mults, lgds = sorted({m for m, _ in grid}), sorted({g for _, g in grid})
    for m in mults:
        assert [grid[(m, g)] for g in lgds] == sorted(grid[(m, g)] for g in lgds)
    for g in lgds:
        assert [grid[(m, g)] for m in mults] == sorted(grid[(m, g)] for m in mults)
    model_total = stress.expected_loss_model(profile, apps).agg(
        F.sum(F.col("expected_loss").cast("decimal(38,6)"))).first()[0]
    assert grid[(1.0, 0.45)] == float(round(model_total))
    whatif = stress.what_if_stress(scoring.five_c_scores(profile)).collect()
    assert [r.avg_total_score for r in whatif] == sorted(r.avg_total_score for r in whatif)
    base = scoring.five_c_scores(profile).agg(F.avg("total_score")).first()[0]
    assert abs(whatif[0].avg_total_score - base) < 0.006


def test_cutoff_sweep_matches_accuracy(spark, profile):
    scores = scoring.five_c_scores(profile)
    sweep = scoring.scorecard_cutoff_sweep(scores).collect()
    assert len(sweep) == 21
    predicted = [r.tp + r.fp for r in sweep]
    assert predicted == sorted(predicted, reverse=True)
    at50 = [r for r in sweep if r.cutoff == 50.0][0]
    acc = scoring.scorecard_accuracy(scores).first()
    assert (at50.tp, at50.fp, at50.tn, at50.fn) == (acc.tp, acc.fp, acc.tn, acc.fn)


def test_approx_percent_rank_is_close_and_monotone(spark, profile):
    exact = ranking.percent_rank_in_segment(profile).select("customer_id", "percent_rank")
    approx = ranking.approx_percent_rank_in_segment(profile, buckets=8)
    j = approx.join(exact, "customer_id")
    assert j.where(F.abs(F.col("approx_percent_rank") - F.col("percent_rank")) > 0.01 + 1 / 8).count() == 0
    assert j.where(F.col("loan_amount").isNull() & (F.col("approx_percent_rank") != F.col("percent_rank"))).count() == 0
    rows = sorted(((r.income_type or "", r.loan_amount, r.approx_percent_rank)
                   for r in approx.where(F.col("loan_amount").isNotNull()).collect()))
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0]:
            assert b[2] >= a[2] - 1e-12
    full = ranking.approx_percent_rank_in_segment(profile).join(exact, "customer_id")
    assert full.where(F.abs(F.col("approx_percent_rank") - F.col("percent_rank")) > 0.01).count() == 0


def test_quantiles_lie_within_exact_bounds(spark, sf001):
    apps = jobs.tables(spark, sf001).applications
    got = {(r.income_type, r.quantile): r.loan_amount for r in ranking.loan_amount_quantiles(apps).collect()}
    values = {}
    for r in apps.select("NAME_INCOME_TYPE", "AMT_CREDIT").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    for seg, vs in values.items():
        vs.sort()
        n = len(vs)
        for q in ranking.DECILES:
            lo = vs[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = vs[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= got[(seg, q)] <= hi and got[(seg, q)] in vs


def _auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_weight_fit_ranks_defaulters_at_least_as_well(spark, profile):
    fitted = {r.factor: r.weight for r in scoring.scorecard_weight_fit(profile).collect()}
    assert abs(sum(fitted.values()) - 100) < 1e-6 and min(fitted.values()) >= 0
    f = scoring.score_factors()

    def scored(weights):
        expr = sum((F.lit(w) * f[n] for n, w in weights), F.lit(0.0))
        return [(r.s, r.defaulted) for r in profile.select(expr.alias("s"), "defaulted").collect()]

    assert _auc(scored(fitted.items())) >= _auc(scored(scoring.SCORE_FACTORS)) - 0.005


def test_validation_marks_the_profile(spark, sf001, tmp_path):
    from riskloom.operators.quality import write_profile_status
    clean = jobs.profile_validation(spark, sf001)
    assert write_profile_status(clean, str(tmp_path / "ok")) == "publishable"
    broken = clean.withColumn("violations", F.when(F.col("check") == "missing_tier", F.lit(2)).otherwise(F.col("violations")))
    assert write_profile_status(broken, str(tmp_path / "bad")) == "not publishable"
