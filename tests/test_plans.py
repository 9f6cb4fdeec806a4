"""Plan shape: built-in expressions only, one scan where one suffices, pushdown, no single-task windows."""

from __future__ import annotations

from riskloom.operators import ranking, segments, trend
from riskloom.plans import folder_jobs as jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_report_plan(spark, sf001):
    for job in (jobs.risk_summary, jobs.payment_trend_by_risk_tier, jobs.rank_in_segment,
                jobs.approx_percent_rank_in_segment, jobs.stress_grid, jobs.scorecard_cutoff_sweep,
                jobs.cohort_pivot, jobs.decomposition_tree):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_segment_expected_loss_scans_once(spark, sf001):
    apps = jobs.tables(spark, sf001).applications
    assert _plan(segments.segment_expected_loss(apps)).count("FileScan") == 1
    assert _plan(segments.segment_expected_loss_by_dimension(apps)).count("FileScan") == 1


def test_trend_filter_reaches_the_scan(spark, sf001):
    plan = _plan(trend.payment_trend(jobs.tables(spark, sf001).payments))
    assert "PushedFilters: [IsNotNull(DAYS_INSTALMENT), IsNotNull(DAYS_ENTRY_PAYMENT)" in plan
    assert "Or(And(GreaterThanOrEqual(DAYS_INSTAL" in plan


def test_ranks_use_no_single_partition_window(spark, sf001):
    p = jobs.profile_table(spark, sf001)
    for df in (ranking.rank_in_segment(p), ranking.percent_rank_in_segment(p)):
        plan = _plan(df)
        assert "SinglePartition" not in plan


def test_histories_share_one_shuffle_by_day(spark, sf001):
    plan = _plan(jobs.history_at_decision(spark, sf001))
    # repeated applications (twice), days, running totals, and both sides of the join
    assert plan.count("Exchange hashpartitioning") == 6
    # of the running totals, only those of decision days reach the join
    assert "Filter (decided" in plan
