"""Every job as a function of (spark, data folder), ready to schedule.

Each function opens the four raw tables of ``folder`` and runs one report,
load or check over them.  Reports over the risk profile read the published
profile table, which is built once for each state of an input folder
(``profile_table``) and written below the session's work folder (the shared
checkpoint folder, see ``riskloom.session.work_folder``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import arrears, columns, default_model, drivers, features, high_risk, history, loss_distribution
from riskloom.operators import profile as prof
from riskloom.operators import quality, ranking, release, repair, reports, scoring, segments, stress, trend
from riskloom.plans.dashboard import refresh_dashboard
from riskloom.plans.publish import PROFILE_VIEW, TREND_VIEW, build_profile_table, built_profile, named_table, publish_table
from riskloom.session import dataset_folder, work_folder
from riskloom.sources import sinks, staging
from riskloom.sources.tables import APPLICATIONS, PAYMENTS, PRIOR, BUREAU, RAW_TABLES, LendingTables
from riskloom.sources.tables import read_lending_tables, table_path, table_state
from riskloom.streaming import jobs as streams

def _folder(spark: SparkSession, folder: str, job: str) -> str:
    return dataset_folder(work_folder(spark), folder, job)


def tables(spark: SparkSession, folder: str) -> LendingTables:
    """The four raw tables of ``folder``."""
    return read_lending_tables(spark, folder)


def profile_table(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """The built risk profile of ``folder``; built on first use, by any application, and after the raw tables changed."""
    state = [table_state(spark, table_path(folder, name)) for name in RAW_TABLES]
    out = _folder(spark, folder, "profile")
    path = None if refresh else built_profile(spark, out, state)
    return spark.read.parquet(path or build_profile_table(tables(spark, folder), out, state))


# Per-applicant figures and the profile.
def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 26-column profile from the raw tables and publish it under its name; return the published table."""
    built = profile_table(spark, folder, refresh=True)
    return named_table(spark, built.inputFiles()[0].rsplit("/", 1)[0], PROFILE_VIEW)


def credit_history_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: unrounded income and loan, DTI, segments, bureau counts and overdue, earlier loans and refusals."""
    return prof.credit_history_profile(tables(spark, folder))


def applicant_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten applicants with the smallest keys: key, loan, income and default label."""
    return prof.applicant_preview(tables(spark, folder).applications)


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: bureau credits, active credits, mean days overdue, total exposure and overdue amount."""
    return features.bureau_features(tables(spark, folder).bureau)


def previous_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant: distinct earlier applications, refused rows and mean granted credit."""
    return features.previous_application_features(tables(spark, folder).prior)


def payment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per applicant, over dated payments: payments, late payments and mean amount paid."""
    return features.payment_features(tables(spark, folder).payments)


# Segments.
def segment_pd(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate of income segments with more than 500 applicants, highest first."""
    return segments.segment_pd(tables(spark, folder).applications)


def segment_ead(spark: SparkSession, folder: str) -> DataFrame:
    """Mean loan exposure of every income segment."""
    return segments.segment_ead(tables(spark, folder).applications)


def segment_pd_ead(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate beside mean exposure for each large, non-NULL income segment."""
    return segments.segment_pd_ead(tables(spark, folder).applications)


def segment_expected_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Expected loss per large income segment from observed PD, 45 % LGD and mean exposure."""
    return segments.segment_expected_loss(tables(spark, folder).applications)


def segment_expected_loss_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Segment expected loss for income type, education, family status and contract type."""
    return segments.segment_expected_loss_by_dimension(tables(spark, folder).applications)


def expected_loss_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Segment-model EL beside the summed customer EL of each large income segment."""
    return reports.expected_loss_comparison(tables(spark, folder).applications, profile_table(spark, folder))


# Trends.
def payment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The trend, published as a named table for the dashboard."""
    t = trend.payment_trend(tables(spark, folder).payments)
    return publish_table(t, f"{_folder(spark, folder, 'trend')}/payment_trend", TREND_VIEW).orderBy("month_bucket")


def payment_trend_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Late-payment trend per income type and 30-day due bucket."""
    t = tables(spark, folder)
    return trend.payment_trend_by_segment(t.payments, t.applications)


def payment_trend_by_risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Late-payment trend per risk tier of the profile and 30-day due bucket."""
    return trend.payment_trend_by_risk_tier(tables(spark, folder).payments, profile_table(spark, folder))


def rolling_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Late % per due bucket with its mean over the bucket and the two older ones."""
    return trend.rolling_late_rate(trend.payment_trend(tables(spark, folder).payments))


# Portfolio reports.
def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row of portfolio totals for the dashboard overview."""
    return reports.portfolio_kpis(profile_table(spark, folder))


def default_rate_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per education level and its multiple of the lowest level's rate."""
    return reports.default_rate_by_education(tables(spark, folder).applications)


def default_rate_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per age band, youngest first."""
    return reports.default_rate_by_age(tables(spark, folder).applications)


def default_rate_by_income_type(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per income type, every segment regardless of size."""
    return reports.default_rate_by_income_type(tables(spark, folder).applications)


def risk_tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants and share of all applicants per risk tier."""
    return reports.risk_tier_distribution(profile_table(spark, folder))


def expected_loss_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Customer EL separately by income type, risk tier and age group."""
    return reports.expected_loss_breakdown(profile_table(spark, folder))


def loss_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of applicants against share of customer EL per risk tier."""
    return reports.loss_concentration(profile_table(spark, folder))


def cohort_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Default % by risk tier for rows of education, age group, income type and family status."""
    return reports.cohort_pivot(profile_table(spark, folder))


def risk_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants and default % over education and age group."""
    return reports.risk_heatmap(profile_table(spark, folder))


def decomposition_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Customer EL split along risk tier, income type and education with shares of parent."""
    return reports.decomposition_tree(profile_table(spark, folder))


# Default dashboard slicer selection.
DEFAULT_SLICE = {"income_type": ("Working", "Commercial associate"), "age_group": ("30-44", "45-59")}


def slice_portfolio(spark: SparkSession, folder: str, selections=DEFAULT_SLICE) -> DataFrame:
    """Portfolio figures over the rows a dashboard slicer keeps (default: two segments, two age groups)."""
    return reports.slice_portfolio(profile_table(spark, folder), selections)


def cohort_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Large-segment default figures checked against the all-segment income-type report."""
    return reports.segment_reconciliation(tables(spark, folder).applications)


def expected_loss_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Customer EL and default rate over every subset of risk tier, income type and age group."""
    return reports.expected_loss_cube(profile_table(spark, folder))


def largest_expected_losses(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 applicants with the largest customer EL, for monitoring."""
    return reports.largest_expected_losses(profile_table(spark, folder))


# Ranks and distributions.
def rank_in_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each applicant's loan within its income segment, largest first."""
    return ranking.rank_in_segment(profile_table(spark, folder))


def percent_rank_in_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Relative position 0-1 of each applicant's loan within its income segment."""
    return ranking.percent_rank_in_segment(profile_table(spark, folder))


def approx_percent_rank_in_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate relative loan position within the segment, for segments too large to sort."""
    return ranking.approx_percent_rank_in_segment(profile_table(spark, folder))


def loan_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate loan-amount deciles per income segment for distribution charts."""
    return ranking.loan_amount_quantiles(tables(spark, folder).applications)


# Scorecards.
def weighted_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Five-factor weighted risk score 0-100 per applicant."""
    return scoring.weighted_risk_score(profile_table(spark, folder))


def five_c_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Character, Capacity, Capital, Collateral and Conditions scores and their total per applicant."""
    return scoring.five_c_scorecard(profile_table(spark, folder))


def five_c_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each C and the dominant C, for the portfolio and per risk tier."""
    return scoring.five_c_profile(scoring.five_c_scores(profile_table(spark, folder)))


def scorecard_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix and accuracy figures of the five-C scorecard at cutoff 50."""
    return scoring.scorecard_accuracy(scoring.five_c_scores(profile_table(spark, folder)))


def scorecard_cutoff_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard accuracy figures at cutoffs 0, 5, ..., 100."""
    return scoring.scorecard_cutoff_sweep(scoring.five_c_scores(profile_table(spark, folder)))


def score_band_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants and default rate per ten-point band of the weighted risk score."""
    return scoring.score_band_default_rates(profile_table(spark, folder))


def scorecard_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Risk-score weights fitted to observed defaults, never ranking worse than the defaults."""
    return scoring.scorecard_weight_fit(profile_table(spark, folder))


# Expected-loss model and stress.
def expected_loss_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-applicant PD x LGD x EAD with PD from the income segment."""
    return stress.expected_loss_model(profile_table(spark, folder), tables(spark, folder).applications)


def stress_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio EL over the 5 x 5 grid of PD multipliers and LGDs."""
    return stress.stress_grid(profile_table(spark, folder), tables(spark, folder).applications)


def stress_grid_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Stressed EL per income segment over the same grid."""
    return stress.stress_grid_by_segment(profile_table(spark, folder), tables(spark, folder).applications)


def what_if_stress(spark: SparkSession, folder: str) -> DataFrame:
    """Five-C results with every C raised by 0 % to 50 %."""
    return stress.what_if_stress(scoring.five_c_scores(profile_table(spark, folder)))


# Data quality.
def staging_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 raw-table checks, written beside the staging tables and returned from there."""
    report = quality.staging_quality_checks(tables(spark, folder))
    return publish_table(report, f"{_folder(spark, folder, 'staging')}/staging_quality_checks")


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan counts per table and key; the orphan rows themselves go to a quarantine folder."""
    t = tables(spark, folder)
    out = _folder(spark, folder, "quarantine")
    return quality.orphan_child_rows({name: publish_table(quality.orphan_rows(rows, t.applications), f"{out}/{name}")
                                      for name, rows in ((BUREAU, t.bureau), (PRIOR, t.prior), (PAYMENTS, t.payments))})


def profile_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Invariant counts of the published profile, written next to it with a publishable flag.

    ``profile_status`` beside the profile holds ``publishable`` when every
    count is 0 and ``not publishable`` otherwise; reports can check it first.
    """
    out = _folder(spark, folder, "profile")
    report = quality.profile_validation(profile_table(spark, folder), tables(spark, folder).applications)
    written = publish_table(report, f"{out}/profile_validation")
    quality.write_profile_status(written, f"{out}/profile_status")
    return written


# Loads and hand-over.
def _sources(folder: str) -> dict[str, str]:
    return {name: table_path(folder, name) for name in RAW_TABLES}


def load_staging_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four raw tables into staging tables and report rows and columns written."""
    return staging.load_staging_tables(spark, _sources(folder), _folder(spark, folder, "staging"))


def stage_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the applications as a typed table with lower-cased names."""
    return staging.stage_extract(spark, table_path(folder, APPLICATIONS), APPLICATIONS,
                                 _folder(spark, folder, "staging"))


def stage_bureau_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the bureau credits as a typed table with lower-cased names."""
    return staging.stage_extract(spark, table_path(folder, BUREAU), BUREAU, _folder(spark, folder, "staging"))


def stage_prior_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the earlier applications as a typed table with lower-cased names."""
    return staging.stage_extract(spark, table_path(folder, PRIOR), PRIOR, _folder(spark, folder, "staging"))


def stage_installment_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the payments in restartable batches of at most 200,000 rows."""
    return staging.stage_installment_payments(spark, table_path(folder, PAYMENTS),
                                              _folder(spark, folder, "staging"))


def export_profile_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profile as a CSV folder with a header and return the rows read back from it."""
    profile = profile_table(spark, folder)
    out = f"{_folder(spark, folder, 'export')}/risk_profile_csv"
    sinks.export_csv(profile, out)
    return sinks.read_csv_export(spark, out, profile.schema)


# Embedded in-memory Derby: visible only inside this Spark application's own JVM.
EMBEDDED_DERBY = "jdbc:derby:memory:riskloom;create=true"
DERBY_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def profile_database_export(spark: SparkSession, folder: str, url: str | None = None,
                            properties: dict | None = None, table: str = "RISK_PROFILE",
                            partitions: int = 8) -> DataFrame:
    """Publish the profile to a database table and read it back in parallel key ranges.

    Without ``url`` an embedded in-memory Derby database is used, which only
    tasks in the same JVM can reach (local mode); on a cluster pass the
    reporting database's URL and driver properties.
    """
    props = dict(properties or (DERBY_DRIVER if url is None else {}))
    target = url or EMBEDDED_DERBY
    profile = profile_table(spark, folder)
    sinks.jdbc_sink(profile, target, table, properties=props, partitions=partitions)
    lo, hi = sinks.key_range(profile, "customer_id")
    return sinks.jdbc_source(spark, target, table, "customer_id", lo, hi, partitions, props)


# Streaming.
def streaming_payment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the payment-features stream over the payments in ``folder`` to the end; return its table."""
    work = _folder(spark, folder, "stream_payment_features")
    schema = tables(spark, folder).payments.schema
    stream = streams.open_stream(spark, f"{table_path(folder, PAYMENTS)}*", schema)
    streams.run_to_end(streams.start_payment_features(stream, f"{work}/table", f"{work}/checkpoint"))
    streams.snapshot_payment_features(spark, f"{work}/table", f"{work}/snapshots")
    return streams.read_payment_features(spark, f"{work}/table", f"{work}/snapshots")


def streaming_payment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Run the payment-trend stream over the payments in ``folder`` to the end; return its table."""
    work = _folder(spark, folder, "stream_payment_trend")
    schema = tables(spark, folder).payments.schema
    stream = streams.open_stream(spark, f"{table_path(folder, PAYMENTS)}*", schema)
    streams.run_to_end(streams.start_payment_trend(stream, f"{work}/table", f"{work}/checkpoint"))
    return streams.read_payment_trend(spark, f"{work}/table")


def streaming_default_rate_by_income_type(spark: SparkSession, folder: str) -> DataFrame:
    """Run the income-type default-rate stream over the applications to the end."""
    work = _folder(spark, folder, "stream_default_rates")
    schema = tables(spark, folder).applications.schema
    stream = streams.open_stream(spark, f"{table_path(folder, APPLICATIONS)}*", schema)
    streams.run_to_end(streams.start_default_rates(stream, f"{work}/table", f"{work}/checkpoint"))
    return streams.read_default_rates(spark, f"{work}/table")


# Further reports in the same domain.
def late_payment_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per due bucket split by how many days late they were paid."""
    return trend.late_payment_severity(tables(spark, folder).payments)


def refusal_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of earlier applications refused per income segment and earlier contract type."""
    t = tables(spark, folder)
    return segments.refusal_rate_by_segment(t.prior, t.applications)


def bureau_exposure_by_credit_type(spark: SparkSession, folder: str) -> DataFrame:
    """Bureau credits, active exposure and overdue amount per credit type, currency and tier."""
    return reports.bureau_exposure_by_credit_type(tables(spark, folder).bureau, profile_table(spark, folder))


def vintage_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate by whole years of bureau credit history before the application."""
    t = tables(spark, folder)
    return reports.vintage_default_rates(t.applications, t.bureau)


# The profile's column rules, each as a table of its own.
def dated_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows that carry both a due day and a paid day."""
    return features.dated_payments(tables(spark, folder).payments)


def payment_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Dated payment rows due 1 to 60 months away, inclusive."""
    return columns.horizon_payments(tables(spark, folder).payments)


def late_payment_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Dated payment rows with a 0/1 flag for payment after the due day."""
    return columns.late_payment_flags(tables(spark, folder).payments)


def applicant_age(spark: SparkSession, folder: str) -> DataFrame:
    """Whole years of age per applicant."""
    return columns.applicant_ages(tables(spark, folder).applications)


def employment_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Whole years employed per applicant, the placeholder offset read as 0."""
    return columns.employment_tenures(tables(spark, folder).applications)


def debt_to_income(spark: SparkSession, folder: str) -> DataFrame:
    """Loan over annual income to 2 places per applicant."""
    return columns.debt_to_income_ratios(tables(spark, folder).applications)


def rounded_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Loan, income and annuity in whole units per applicant."""
    return columns.whole_unit_amounts(tables(spark, folder).applications)


def age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Age and profile age group per applicant."""
    return columns.applicant_age_groups(tables(spark, folder).applications)


def late_payment_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Dated and late payments and the whole-percent late share of every applicant."""
    t = tables(spark, folder)
    return columns.late_payment_rates(t.applications, t.payments)


def customer_expected_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Late share x 45 % x loan of every applicant; NULL without dated payments."""
    t = tables(spark, folder)
    return columns.customer_expected_losses(t.applications, t.payments)


def risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    """The tier rule's four inputs and its tier for every customer of the published profile."""
    return columns.risk_tiers(profile_table(spark, folder))


def default_rate_by_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per count of refused earlier applications, 3 or more pooled."""
    return reports.default_rate_by_refusals(profile_table(spark, folder))


def default_rate_by_risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per risk tier of the published profile."""
    return reports.default_rate_by_risk_tier(profile_table(spark, folder))


def default_rate_by_dti_band(spark: SparkSession, folder: str) -> DataFrame:
    """Default rate per band of loan over annual income."""
    return reports.default_rate_by_dti_band(tables(spark, folder).applications)


# Default risk, arrears and losses.
def default_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each applicant's probability of default, by a model that learned from applicants of other folds."""
    return default_model.default_probability_model(profile_table(spark, folder), tables(spark, folder).applications)


def risk_driver_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric profile attributes by how well each alone tells defaulters from others."""
    return drivers.risk_driver_ranking(profile_table(spark, folder))


def portfolio_loss_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """The portfolio loss at five confidence levels when defaults cluster, beside the expected loss."""
    return loss_distribution.portfolio_loss_distribution(tables(spark, folder).applications)


def payment_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """What fell due, what was paid and what never was, per applicant."""
    return arrears.payment_shortfall(tables(spark, folder).payments)


def delinquency_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How credits move between states of delinquency within 30 days."""
    return arrears.delinquency_roll_rates(tables(spark, folder).payments)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all dashboard tables from one build of the profile and report what readers find."""
    return refresh_dashboard(tables(spark, folder), _folder(spark, folder, "dashboard"))


def high_risk_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of up to three attributes that default more than any broader segment."""
    return high_risk.high_risk_segments(profile_table(spark, folder))


def adjusted_default_odds(spark: SparkSession, folder: str) -> DataFrame:
    """The effect of each attribute value on default, net of five other attributes."""
    return high_risk.adjusted_default_odds(tables(spark, folder).applications)


def history_at_decision(spark: SparkSession, folder: str) -> DataFrame:
    """What was known about the applicant on the day of each earlier application."""
    t = tables(spark, folder)
    return history.history_at_decision(t.bureau, t.prior, t.payments)


def observed_loss_given_default(spark: SparkSession, folder: str) -> DataFrame:
    """The share of defaulted credits that was never recovered, per income segment."""
    t = tables(spark, folder)
    return history.observed_loss_given_default(t.applications, t.payments)


def data_quality_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How many applicants' profiles change once repeated rows and misspelt statuses are repaired."""
    return repair.data_quality_impact(profile_table(spark, folder), tables(spark, folder))


def profile_public_release(spark: SparkSession, folder: str) -> DataFrame:
    """Write the public copy of the profile as CSV, replacing the last one, and return the rows read back."""
    rows = release.public_release(profile_table(spark, folder))
    out = f"{_folder(spark, folder, 'export')}/public_profile_csv"
    sinks.export_csv(rows, out)
    return sinks.read_csv_export(spark, out, rows.schema)
