"""Report and dashboard figures on small inputs, worked out by hand."""
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from ledgerflow.operators import reports as R

TB = ("gl_category string, line_of_business string, region string, {} string, "
      "balance decimal(28,2)")
LOG = ("batch_id string, booking_date date, claim_id string, late_type string, entry_type string, "
       "gl_category string, line_of_business string, origin_period string, posting_period string, "
       "adjustment decimal(18,2), report_lag_days int")
BOOKED_ON = date(2025, 10, 15)


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


@pytest.fixture(scope="module")
def tb(spark):
    """Cyber has premium in two months; Marine, and the month without a name, have none."""
    return spark.createDataFrame([
        ("REVENUE", "Cyber", "US", "2025-01", D("300.00")), ("LOSS", "Cyber", "US", "2025-01", D("100.00")),
        ("RESERVE", "Cyber", "US", "2025-01", D("50.00")), ("REVENUE", "Cyber", "US", "2025-03", D("100.00")),
        ("EXPENSE", "Cyber", "US", "2025-03", D("25.00")), ("LOSS", "Marine", None, "2022-12", D("7.00")),
        ("EXPENSE", "Marine", None, None, D("1.00"))], TB.format("posting_period"))


@pytest.fixture(scope="module")
def tbo(spark):
    """As ``tb``, but 40 of January's losses belong to March."""
    return spark.createDataFrame([
        ("REVENUE", "Cyber", "US", "2025-01", D("300.00")), ("LOSS", "Cyber", "US", "2025-01", D("60.00")),
        ("RESERVE", "Cyber", "US", "2025-01", D("50.00")), ("REVENUE", "Cyber", "US", "2025-03", D("100.00")),
        ("EXPENSE", "Cyber", "US", "2025-03", D("25.00")), ("LOSS", "Cyber", "US", "2025-03", D("40.00"))],
        TB.format("origin_period"))


@pytest.fixture(scope="module")
def log(spark):
    prior, late = "PRIOR_PERIOD_ADJ", "LATE_ADJ"
    return spark.createDataFrame([
        ("B1", BOOKED_ON, "C1", "LATE_REPORTED", prior, "LOSS", "Cyber", "2025-01", "2025-10", D("10.00"), 3),
        ("B1", BOOKED_ON, "C1", "LATE_REPORTED", prior, "LOSS", "Cyber", "2025-01", "2025-10", D("-4.00"), 4),
        ("B1", BOOKED_ON, "C2", "LATE_REPORTED", prior, "LOSS", "Cyber", "2025-01", "2025-10", D("1.00"), None),
        ("B2", BOOKED_ON, "C2", "DEVELOPMENT", late, "RESERVE", "Cyber", None, None, D("2.00"), None)], LOG)


def test_actuarial_report_needs_premium_of_the_same_year(spark):
    claims = spark.createDataFrame([
        ("Cyber", 2024, D("10.00"), D("4.00"), D("6.00")), ("Cyber", 2024, None, D("1.00"), None),
        ("Cyber", 2025, D("5.00"), None, None), (None, 2024, D("1.00"), None, None)],
        "line_of_business string, accident_year int, incurred_amount decimal(18,2), "
        "paid_amount decimal(18,2), reserve_amount decimal(18,2)")
    policies = spark.createDataFrame(
        [("Cyber", 2024, D("20.00")), ("Cyber", 2024, D("10.00")), ("Cyber", None, D("9.00"))],
        "line_of_business string, policy_year int, gross_written_premium decimal(18,2)")
    assert rows(R.actuarial_report(claims, policies), "line_of_business", "accident_year") == [
        (None, 2024, None, D("1.00"), None, None, 1, None),
        ("Cyber", 2024, D("30.00"), D("10.00"), D("5.00"), D("6.00"), 2, 0.3333),
        ("Cyber", 2025, None, D("5.00"), None, None, 1, None)]


def test_risk_and_claims_reports_round_means_half_up(spark):
    triage = spark.createDataFrame([
        ("Cyber", "US", "P1", True, None, 0.8, D("5.00")), ("Cyber", "US", "P1", False, True, 0.751, D("1.00"))],
        "line_of_business string, region string, triage_priority string, fraud_flag boolean, "
        "litigation_flag boolean, fraud_score double, incurred_amount decimal(18,2)")
    assert rows(R.risk_fraud_report(triage)) == [("Cyber", "US", "P1", 2, 1, 1, 0.776, D("6.00"))]
    claims = spark.createDataFrame([
        ("Cyber", None, "OPEN", "LARGE", D("5.00"), D("1.00"), None, days) for days in (1, 2, 2, 0)],
        "line_of_business string, region string, claim_status string, severity_band string, "
        "incurred_amount decimal(18,2), paid_amount decimal(18,2), reserve_amount decimal(18,2), "
        "report_lag_days int")
    assert rows(R.claims_report(claims)) == [
        ("Cyber", None, "OPEN", "LARGE", 4, D("20.00"), D("4.00"), None, 1.3)]


def test_restated_report_moves_losses_to_their_month(tbo):
    assert rows(R.finance_report_by_origin(tbo), "origin_period") == [
        ("Cyber", "US", "2025-01", D("300.00"), D("0.00"), D("60.00"), D("50.00"), D("190.00"), 0.3667, 0.3667),
        ("Cyber", "US", "2025-03", D("100.00"), D("25.00"), D("40.00"), D("0.00"), D("35.00"), 0.4, 0.65)]


def test_booked_and_restated_ratios_differ_where_losses_moved(tb, tbo):
    fin, origin = R.finance_report(tb), R.finance_report_by_origin(tbo)
    assert rows(R.booked_vs_restated(fin, origin)) == [
        ("2025-01", 0.5, pytest.approx(11 / 30)), ("2025-03", 0.0, 0.4)]
    top = rows(R.top_restatements(fin, origin))
    assert [r[0] for r in top] == ["2025-03", "2025-01"]
    assert [r[3] for r in top] == [pytest.approx(40), pytest.approx(-40 / 3)]
    assert rows(R.top_restatements(fin, origin, k=1)) == top[:1]


def test_trends_reach_back_from_the_latest_month(tb, tbo):
    trend = rows(R.ratio_trend(R.finance_report(tb), R.finance_report_by_origin(tbo), tb, 24), "view",
                 "period_month")
    assert trend == [
        (date(2025, 1, 1), R.BOOKED_VIEW, 0.5, 0.5), (date(2025, 3, 1), R.BOOKED_VIEW, 0.0, 0.25),
        (date(2025, 1, 1), R.RESTATED_VIEW, pytest.approx(11 / 30), pytest.approx(11 / 30)),
        (date(2025, 3, 1), R.RESTATED_VIEW, 0.4, 0.65)]
    assert rows(R.balance_trend(tb, 1), "gl_category") == [
        (date(2025, 3, 1), "EXPENSE", D("25.00")), (date(2025, 3, 1), "REVENUE", D("100.00"))]


def test_results_by_line(tb):
    assert rows(R.results_by_line(R.finance_report(tb)), "line_of_business") == [
        ("Cyber", D("400.00"), D("150.00"), D("225.00"), 0.4375),
        ("Marine", D("0.00"), D("7.00"), D("-8.00"), None)]


def test_account_balances_add_months_and_postings(spark):
    balances = spark.createDataFrame(
        [("5000", "Losses Paid", "LOSS", D("1.50"), 2), ("5000", "Losses Paid", "LOSS", D("-0.50"), 3)],
        "account_code string, account_name string, gl_category string, balance decimal(28,2), "
        "posting_count bigint")
    assert rows(R.account_balances(balances)) == [("5000", "Losses Paid", "LOSS", D("1.00"), 5)]


def test_late_summaries_count_claims_once(spark, log):
    summary = R.late_arrival_summary(log)
    assert rows(R.late_journal_listing(summary), "batch_id") == [
        ("B1", BOOKED_ON, "LATE_REPORTED", "PRIOR_PERIOD_ADJ", "LOSS", "Cyber", "2025-01", "2025-10", 2,
         D("7.00"), 4.0),
        ("B2", BOOKED_ON, "DEVELOPMENT", "LATE_ADJ", "RESERVE", "Cyber", None, None, 1, D("2.00"), None)]
    assert rows(R.adjustments_by_origin(log), "entry_type") == [
        (None, "LATE_ADJ", D("2.00")), (date(2025, 1, 1), "PRIOR_PERIOD_ADJ", D("7.00"))]
    assert rows(R.adjustments_by_type(log), "late_type") == [
        ("DEVELOPMENT", "RESERVE", D("2.00"), 1), ("LATE_REPORTED", "LOSS", D("7.00"), 2)]
    calendar = spark.createDataFrame(
        [("2025-08", "CLOSED", datetime(2025, 10, 15), "controller"),
         ("2025-09", "CLOSED", datetime(2025, 10, 15), "controller"), ("2025-10", "OPEN", None, None)],
        "posting_period string, status string, closed_at timestamp, closed_by string")
    assert rows(R.late_kpis(log, calendar)) == [(2, 2, D("7.00"), D("2.00"), 2, "2025-09")]
    assert rows(R.late_kpis(log.limit(0), calendar)) == [(0, 0, D("0.00"), D("0.00"), 2, "2025-09")]
    assert rows(R.period_listing(calendar), "posting_period")[2] == ("2025-10", "OPEN", None, None)
