"""Entry points that run each analysis on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bureaumill.analytics import (
    accounts,
    backtest,
    customers,
    links,
    members,
    portfolio,
    scores,
)
from bureaumill.analytics.features import FEATURE_CODES, build_credit_features
from bureaumill.analytics.vintages import compute_vintage_curves
from bureaumill.operators.hits import report_hits
from bureaumill.operators.reports import PARTNER, filter_valid_reports
from bureaumill.periods import SCORE_BASELINE_YEAR
from bureaumill.sources.inputs import read_deliveries, read_input


def report_credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade, inquiry, collection, bankruptcy and score features for each report."""
    reports = filter_valid_reports(read_deliveries(spark, data_dir)).select(
        "*", report_hits(FEATURE_CODES)
    )
    return build_credit_features(reports, "id", "file_date", PARTNER)


def partner_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest customer profile for each partner."""
    return customers.get_latest_profiles(read_deliveries(spark, data_dir))


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's addresses with their validity periods."""
    return customers.build_address_history(read_deliveries(spark, data_dir))


def inquiry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's deduplicated inquiries with a trailing 30-day count."""
    return customers.deduplicate_inquiries(read_deliveries(spark, data_dir))


def public_record_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's deduplicated public records in their latest known state."""
    return customers.get_latest_public_records(read_deliveries(spark, data_dir))


def application_report_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loan application to the latest report and score as of its application date."""
    applications = read_input(spark, data_dir, "loan_applications")
    return customers.join_applications_to_reports(
        applications, read_deliveries(spark, data_dir)
    )


def account_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts added, changed or removed between a partner's consecutive reports."""
    return accounts.get_account_changes(read_deliveries(spark, data_dir))


def score_cutoff_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approvals and defaults at every score cutoff, with the score's KS and AUC."""
    applications = read_input(spark, data_dir, "loan_applications")
    return backtest.backtest_score_cutoffs(
        applications, read_deliveries(spark, data_dir)
    )


def delinquency_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balances and arrears by month and account type, with subtotals."""
    return portfolio.summarize_delinquency(read_deliveries(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of balances by year and account type."""
    return portfolio.estimate_balance_quantiles(read_deliveries(spark, data_dir))


def trade_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative bad rate by origination year and account age."""
    return compute_vintage_curves(read_deliveries(spark, data_dir))


def trade_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment rating transition matrix."""
    return portfolio.compute_roll_rates(read_deliveries(spark, data_dir))


def score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score band transition matrix."""
    return scores.compute_band_migration(read_deliveries(spark, data_dir))


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly score drift against the baseline year."""
    return scores.compute_population_stability(
        read_deliveries(spark, data_dir), SCORE_BASELINE_YEAR
    )


def member_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the partners' current balances to each creditor's ultimate parent."""
    creditors = read_input(spark, data_dir, "bureau_members")
    return members.compute_group_exposure(creditors, read_deliveries(spark, data_dir))


def approx_member_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct partners each creditor inquired about, per year and overall."""
    return members.estimate_member_reach(read_deliveries(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the report ids that belong to the same person or identity ring."""
    return links.cluster_identities(read_deliveries(spark, data_dir))


def alert_address_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report ids linked to a fraud alert through shared addresses, with hop counts."""
    return links.compute_alert_distances(read_deliveries(spark, data_dir))
