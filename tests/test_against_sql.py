"""Every job with reference SQL returns exactly the rows the SQL returns, on two data folders."""

from __future__ import annotations

import pytest

from conftest import duck, rows_of, sql_rows
from riskloom.operators import arrears, columns, drivers, features, high_risk, history, profile, quality, ranking, repair
from riskloom.operators import reports, scoring, segments, stress, trend
from riskloom.plans import folder_jobs as jobs
from riskloom.sources import staging

CASES = [
    (jobs.risk_summary, profile.RISK_SUMMARY_SQL),
    (jobs.credit_history_profile, profile.CREDIT_HISTORY_PROFILE_SQL),
    (jobs.applicant_preview, profile.APPLICANT_PREVIEW_SQL),
    (jobs.bureau_features, features.BUREAU_FEATURES_SQL),
    (jobs.previous_application_features, features.PREVIOUS_APPLICATION_FEATURES_SQL),
    (jobs.payment_features, features.PAYMENT_FEATURES_SQL),
    (jobs.segment_pd, segments.SEGMENT_PD_SQL),
    (jobs.segment_ead, segments.SEGMENT_EAD_SQL),
    (jobs.segment_pd_ead, segments.SEGMENT_PD_EAD_SQL),
    (jobs.segment_expected_loss, segments.SEGMENT_EXPECTED_LOSS_SQL),
    (jobs.segment_expected_loss_by_dimension, segments.SEGMENT_EXPECTED_LOSS_BY_DIMENSION_SQL),
    (jobs.expected_loss_comparison, reports.EXPECTED_LOSS_COMPARISON_SQL),
    (jobs.payment_trend, trend.PAYMENT_TREND_SQL),
    (jobs.payment_trend_by_segment, trend.PAYMENT_TREND_BY_SEGMENT_SQL),
    (jobs.payment_trend_by_risk_tier, trend.PAYMENT_TREND_BY_RISK_TIER_SQL),
    (jobs.rolling_late_rate, trend.ROLLING_LATE_RATE_SQL),
    (jobs.portfolio_kpis, reports.PORTFOLIO_KPIS_SQL),
    (jobs.default_rate_by_education, reports.DEFAULT_RATE_BY_EDUCATION_SQL),
    (jobs.default_rate_by_age, reports.DEFAULT_RATE_BY_AGE_SQL),
    (jobs.default_rate_by_income_type, reports.DEFAULT_RATE_BY_INCOME_TYPE_SQL),
    (jobs.risk_tier_distribution, reports.RISK_TIER_DISTRIBUTION_SQL),
    (jobs.expected_loss_breakdown, reports.EXPECTED_LOSS_BREAKDOWN_SQL),
    (jobs.loss_concentration, reports.LOSS_CONCENTRATION_SQL),
    (jobs.cohort_pivot, reports.COHORT_PIVOT_SQL),
    (jobs.risk_heatmap, reports.RISK_HEATMAP_SQL),
    (jobs.decomposition_tree, reports.DECOMPOSITION_TREE_SQL),
    (jobs.slice_portfolio, reports.SLICE_PORTFOLIO_SQL),
    (jobs.cohort_reconciliation, reports.COHORT_RECONCILIATION_SQL),
    (jobs.expected_loss_cube, reports.EXPECTED_LOSS_CUBE_SQL),
    (jobs.largest_expected_losses, reports.LARGEST_EXPECTED_LOSSES_SQL),
    (jobs.rank_in_segment, ranking.RANK_IN_SEGMENT_SQL),
    (jobs.percent_rank_in_segment, ranking.PERCENT_RANK_IN_SEGMENT_SQL),
    (jobs.weighted_risk_score, scoring.WEIGHTED_RISK_SCORE_SQL),
    (jobs.five_c_scorecard, scoring.FIVE_C_SCORECARD_SQL),
    (jobs.five_c_profile, scoring.FIVE_C_PROFILE_SQL),
    (jobs.scorecard_accuracy, scoring.SCORECARD_ACCURACY_SQL),
    (jobs.scorecard_cutoff_sweep, scoring.SCORECARD_CUTOFF_SWEEP_SQL),
    (jobs.score_band_default_rates, scoring.SCORE_BAND_DEFAULT_RATES_SQL),
    (jobs.expected_loss_model, stress.EXPECTED_LOSS_MODEL_SQL),
    (jobs.stress_grid, stress.STRESS_GRID_SQL),
    (jobs.stress_grid_by_segment, stress.STRESS_GRID_BY_SEGMENT_SQL),
    (jobs.what_if_stress, stress.WHAT_IF_STRESS_SQL),
    (jobs.staging_quality_checks, quality.STAGING_QUALITY_CHECKS_SQL),
    (jobs.orphan_child_rows, quality.ORPHAN_CHILD_ROWS_SQL),
    (jobs.profile_validation, quality.PROFILE_VALIDATION_SQL),
    (jobs.load_staging_tables, staging.LOAD_STAGING_TABLES_SQL),
    (jobs.stage_applications, staging.STAGE_APPLICATIONS_SQL),
    (jobs.stage_bureau_credits, staging.STAGE_BUREAU_CREDITS_SQL),
    (jobs.stage_prior_applications, staging.STAGE_PRIOR_APPLICATIONS_SQL),
    (jobs.stage_installment_payments, staging.STAGE_INSTALLMENT_PAYMENTS_SQL),
    (jobs.export_profile_csv, profile.RISK_SUMMARY_SQL),
    (jobs.streaming_payment_features, features.PAYMENT_FEATURES_SQL),
    (jobs.streaming_payment_trend, trend.PAYMENT_TREND_SQL),
    (jobs.streaming_default_rate_by_income_type, reports.DEFAULT_RATE_BY_INCOME_TYPE_SQL),
    (jobs.late_payment_severity, trend.LATE_PAYMENT_SEVERITY_SQL),
    (jobs.refusal_rate_by_segment, segments.REFUSAL_RATE_BY_SEGMENT_SQL),
    (jobs.bureau_exposure_by_credit_type, reports.BUREAU_EXPOSURE_BY_CREDIT_TYPE_SQL),
    (jobs.vintage_default_rates, reports.VINTAGE_DEFAULT_RATES_SQL),
    (jobs.default_rate_by_refusals, reports.DEFAULT_RATE_BY_REFUSALS_SQL),
    (jobs.default_rate_by_risk_tier, reports.DEFAULT_RATE_BY_RISK_TIER_SQL),
    (jobs.dated_payments, columns.DATED_PAYMENTS_SQL),
    (jobs.payment_horizon, columns.PAYMENT_HORIZON_SQL),
    (jobs.late_payment_flag, columns.LATE_PAYMENT_FLAG_SQL),
    (jobs.applicant_age, columns.APPLICANT_AGE_SQL),
    (jobs.employment_tenure, columns.EMPLOYMENT_TENURE_SQL),
    (jobs.debt_to_income, columns.DEBT_TO_INCOME_SQL),
    (jobs.rounded_amounts, columns.ROUNDED_AMOUNTS_SQL),
    (jobs.age_group, columns.AGE_GROUP_SQL),
    (jobs.late_payment_rate, columns.LATE_PAYMENT_RATE_SQL),
    (jobs.customer_expected_loss, columns.CUSTOMER_EXPECTED_LOSS_SQL),
    (jobs.risk_tier, columns.RISK_TIER_SQL),
    (jobs.default_rate_by_dti_band, reports.DEFAULT_RATE_BY_DTI_BAND_SQL),
    (jobs.risk_driver_ranking, drivers.RISK_DRIVER_RANKING_SQL),
    (jobs.payment_shortfall, arrears.PAYMENT_SHORTFALL_SQL),
    (jobs.delinquency_roll_rates, arrears.DELINQUENCY_ROLL_RATES_SQL),
    (jobs.high_risk_segments, high_risk.HIGH_RISK_SEGMENTS_SQL),
    (jobs.history_at_decision, history.HISTORY_AT_DECISION_SQL),
    (jobs.observed_loss_given_default, history.OBSERVED_LOSS_GIVEN_DEFAULT_SQL),
    (jobs.data_quality_impact, repair.DATA_QUALITY_IMPACT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    con = duck(folder)
    assert rows_of(job(spark, folder)) == sql_rows(con, sql)


def test_profile_database_round_trip(spark, sf001):
    back = jobs.profile_database_export(spark, sf001, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert rows_of(back) == sql_rows(duck(sf001), profile.RISK_SUMMARY_SQL)
