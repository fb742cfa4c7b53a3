"""Hand-computed journal cases: booking date 2024-06-15, months up to 2024-05 closed."""
from datetime import date, datetime
from decimal import Decimal

from ledgerflow.operators import late as L
from ledgerflow.operators.ledger import close_periods, register_periods
from ledgerflow.schemas import PERIOD_CONTROL

BOOKING = date(2024, 6, 15)
CLAIM = "claim_id string, line_of_business string, region string, currency string, " \
        "report_lag_days int, loss_date date, report_date date, paid_amount decimal(18,2), " \
        "reserve_amount decimal(18,2)"
GL = "source_ref string, ref_type string, account_code string, origin_period string, " \
     "amount decimal(18,2)"


def _calendar(spark):
    months = spark.createDataFrame([(f"2024-{m:02d}",) for m in range(1, 7)], "posting_period string")
    cal = register_periods(spark.createDataFrame([], PERIOD_CONTROL), months)
    return close_periods(cal, "2024-05", "2024-06", "controller", datetime(2024, 6, 15, 9))


def _journals(spark, claims, booked_lines):
    facts = spark.createDataFrame(claims, CLAIM)
    gl = spark.createDataFrame(booked_lines, GL)
    deltas = L.delta_journals(L.required_postings(facts), L.booked_positions(gl, facts))
    routed = L.route_journals(deltas, _calendar(spark), BOOKING)
    return sorted((r["account_code"], r["origin_period"], r["entry_type"], r["posting_period"],
                   r["adjustment"]) for r in routed.collect())


def _claim(loss, report, paid, reserve):
    return ("C1", "Property", "US", "USD", 0, loss, report,
            Decimal(paid), Decimal(reserve))


def test_new_claim_with_old_loss(spark):
    got = _journals(spark, [_claim(date(2024, 1, 10), date(2024, 6, 15), "300", "700")], [])
    assert got == [("5000", "2024-01", "PRIOR_PERIOD_ADJ", "2024-06", Decimal("300.00")),
                   ("5100", "2024-06", "LATE_ADJ", "2024-06", Decimal("700.00"))]


def test_close_out(spark):
    booked = [("C1", "CLAIM", "5000", "2024-03", Decimal("100")),
              ("C1", "CLAIM", "5100", "2024-03", Decimal("400"))]
    got = _journals(spark, [_claim(date(2024, 3, 1), date(2024, 3, 5), "550", "0")], booked)
    assert got == [("5000", "2024-03", "PRIOR_PERIOD_ADJ", "2024-06", Decimal("450.00")),
                   ("5100", "2024-03", "PRIOR_PERIOD_ADJ", "2024-06", Decimal("-400.00"))]


def test_open_month(spark):
    booked = [("C1", "CLAIM", "5000", "2024-06", Decimal("50"))]
    got = _journals(spark, [_claim(date(2024, 6, 2), date(2024, 6, 3), "80", "0")], booked)
    assert got == [("5000", "2024-06", "LATE_ADJ", "2024-06", Decimal("30.00"))]


def test_loss_date_moved(spark):
    booked = [("C1", "CLAIM", "5000", "2024-02", Decimal("200"))]
    got = _journals(spark, [_claim(date(2024, 4, 1), None, "200", "0")], booked)
    assert got == [("5000", "2024-02", "PRIOR_PERIOD_ADJ", "2024-06", Decimal("-200.00")),
                   ("5000", "2024-04", "PRIOR_PERIOD_ADJ", "2024-06", Decimal("200.00"))]


def test_replay_posts_nothing(spark):
    booked = [("C1", "CLAIM", "5000", "2024-01", Decimal("300")),
              ("C1", "CLAIM", "5100", "2024-06", Decimal("700"))]
    got = _journals(spark, [_claim(date(2024, 1, 10), date(2024, 6, 15), "300", "700")], booked)
    assert got == []


def test_open_origin_without_required_side_posts_on_first_of_month(spark):
    booked = [("C1", "CLAIM", "5100", "2024-07", Decimal("10"))]
    facts = spark.createDataFrame([_claim(date(2024, 7, 1), date(2024, 8, 1), "0", "0")], CLAIM)
    gl = spark.createDataFrame(booked, GL)
    deltas = L.delta_journals(L.required_postings(facts), L.booked_positions(gl, facts))
    routed = {(r["account_code"], r["origin_period"]): r for r in
              L.route_journals(deltas, _calendar(spark), BOOKING).collect()}
    assert routed[("5100", "2024-07")]["posting_date"] == date(2024, 7, 1)
    assert routed[("5100", "2024-07")]["entry_type"] == "LATE_ADJ"


def test_older_delivery_is_superseded(spark):
    schema = "claim_id string, extract_ts string, paid_amount double"
    known = spark.createDataFrame([("C1", "2025-11-15", 900.0), ("C2", "2025-09-30T10:00:00", 1.0)], schema)
    batch = spark.createDataFrame([("C1", "2025-10-15", 500.0), ("C2", "2025-10-15", 2.0),
                                   ("C3", "2025-10-15", 3.0), (None, "2025-10-15", 4.0)], schema)
    assert [r["paid_amount"] for r in L.superseded_facts(batch, known).collect()] == [500.0]


def test_facts_without_a_delivery_date_go_to_quarantine(spark):
    facts = spark.createDataFrame([("C1", "2025-10-15"), ("C2", None), ("C3", "soon")],
                                  "claim_id string, extract_ts string")
    rows = {r["claim_id"]: r["_dq_status"] for r in L.undated_facts(facts).collect()}
    assert rows == {"C2": "FAIL", "C3": "FAIL"}
