"""Journals, logs and judges by value, on rows made up for the tests."""
from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerflow.operators import controls as A
from ledgerflow.operators import late as L
from ledgerflow.operators import semantic as J
from ledgerflow.operators.quality import latest_quality_run
from ledgerflow.schemas import CONTROL_EXCEPTION, DQ_RESULT, GL_DETAIL, INGESTION_AUDIT
from ledgerflow.sources.tables import align_to_schema

BOOKING, AT = date(2025, 10, 15), datetime(2025, 10, 15, 8)
ROUTED = ("claim_id string, account_code string, origin_period string, previously_booked decimal(28,2), "
          "now_required decimal(28,2), adjustment decimal(28,2), entry_type string, "
          "posting_period string, posting_date date")


def routed(spark):
    return spark.createDataFrame([
        ("C1", "5000", "2025-03", D(100), D(150), D(50), "PRIOR_PERIOD_ADJ", "2025-10", BOOKING),
        ("C2", "5100", "2025-10", D(0), D(70), D(70), "LATE_ADJ", "2025-10", date(2025, 10, 2))], ROUTED)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_journal_lines_have_the_attributes_of_the_latest_booked_line(spark):
    gl = spark.createDataFrame([
        ("C1", "CLAIM", 0, date(2025, 3, 1), "base", "Cyber", "US", "USD"),
        ("C1", "CLAIM", 1, date(2025, 2, 1), "later", "Marine", "EMEA", "EUR"),
        ("C2", "POLICY", 2, date(2025, 3, 1), "other", "Energy", "US", "USD")],
        "source_ref string, ref_type string, _batch_seq long, posting_date date, gl_id string, "
        "line_of_business string, region string, currency string")
    claims = spark.createDataFrame([("C1", "Cyber", "US", "USD"), ("C2", "D&O", "APAC", None)],
                                   "claim_id string, line_of_business string, region string, currency string")
    attributes = L.journal_attributes(gl, claims, claims.select("claim_id"))
    ledger = align_to_schema(gl, GL_DETAIL)
    lines = L.post_journals(ledger, routed(spark), attributes, "20251015_LATE", 1, BOOKING, AT)
    assert rows(lines.select("gl_id", "line_of_business", "region", "currency", "gl_category", "amount",
                             "_batch_seq", "_late_arrival"), "gl_id") == [
        ("CLAIM-C1-5000-PRIOR_PERIOD_ADJ-2025-03-2025-10-20251015_LATE", "Marine", "EMEA", "EUR", "LOSS",
         D("50.00"), 1, True),
        ("CLAIM-C2-5100-LATE_ADJ-2025-10-2025-10-20251015_LATE", "D&O", "APAC", "USD", "RESERVE",
         D("70.00"), 1, True)]
    again = L.post_journals(ledger.unionByName(lines), routed(spark), attributes, "20251015_LATE", 1, BOOKING, AT)
    assert again.isEmpty()


def test_late_arrival_log(spark):
    required = spark.createDataFrame([("C1", "Cyber", "US", 12), ("C1", "Cyber", "US", 12), ("C2", "D&O", None, 400)],
                                     "claim_id string, line_of_business string, region string, report_lag_days int")
    types = spark.createDataFrame([("C1", L.DEVELOPMENT), ("C2", L.LATE_REPORTED)], "claim_id string, late_type string")
    log = L.late_arrival_log(routed(spark), required, types, "B", BOOKING, AT)
    assert rows(log.drop("logged_at"), "claim_id") == [
        ("B", BOOKING, "C1", "DEVELOPMENT", "5000", "LOSS", "Cyber", "US", "2025-03", "2025-10",
         "PRIOR_PERIOD_ADJ", D("100.00"), D("150.00"), D("50.00"), 12),
        ("B", BOOKING, "C2", "LATE_REPORTED", "5100", "RESERVE", "D&O", None, "2025-10", "2025-10",
         "LATE_ADJ", D("0.00"), D("70.00"), D("70.00"), 400)]


def verdicts(df):
    return {r[0]: (r["_verdict"]["ok"], not r["_verdict"]["issue"]) for r in df.collect()}


def test_cause_and_line_judge(spark):
    claims = spark.createDataFrame([
        ("plausible", "Marine", "Cargo Loss"), ("implausible", "Cyber", "Flood"),
        ("unknown cause", "Cyber", None), ("unknown line", None, "Flood")],
        "claim_id string, line_of_business string, cause_of_loss string")
    found = J.cause_line_judge(spark)(claims).select("claim_id", "_verdict")
    assert verdicts(found) == {"plausible": (True, True), "implausible": (False, False),
                               "unknown cause": (False, False), "unknown line": (True, True)}


def test_description_and_cause_judge(spark):
    notices = spark.createDataFrame([
        ("named", "WATER DAMAGE AFTER FLOOD", "Flood"), ("other", "Fire in the kitchen", "Flood"),
        ("no text", None, "Flood"), ("no claim", "Flood", None)],
        "fnol_id string, description string, claim_cause_of_loss string")
    flagged, metrics = J.semantic_check(notices, J.DESCRIPTION_CHECK, J.description_cause_judge(), "rules", "R", None)
    assert {r["fnol_id"] for r in flagged.collect()} == {"other", "no text", "no claim"}
    assert rows(metrics.select("rows_evaluated", "rows_flagged", "flag_rate"), "flag_rate") == [(4, 3, 0.75)]


def test_audit_trail_counts_per_run_newest_first(spark):
    audit = spark.createDataFrame([("R1", "claim", "SUCCESS"), ("R2", "claim", "FAILED"), ("R2", "policy", "WARN"),
                                   ("R2", "party", "SUCCESS"), ("R2", "party", "SUCCESS")],
                                  "abc_run_id string, entity string, status string")
    exceptions = spark.createDataFrame([("R2", "claim")] * 2, "abc_run_id string, entity string")
    found = A.audit_trail(align_to_schema(audit, INGESTION_AUDIT), align_to_schema(exceptions, CONTROL_EXCEPTION))
    assert [tuple(r) for r in found.collect()] == [("R2", 3, 1, 1, 2), ("R1", 1, 0, 0, 0)]


def test_latest_quality_run_lists_failing_rules_first(spark):
    log = spark.createDataFrame(
        [("DQ1", "claim", "A", "HIGH", 9, False), ("DQ2", "claim", "A", "HIGH", 0, True),
         ("DQ2", "policy", "B", "MEDIUM", 2, False), ("DQ2", "party", "C", "HIGH", 1, False),
         ("DQ2", "claim", "D", "HIGH", 1, False)],
        "dq_run_id string, entity string, rule_id string, severity string, rows_failed long, passed boolean")
    found = latest_quality_run(align_to_schema(log, DQ_RESULT).withColumn("rows_evaluated", F.lit(9)))
    assert [(r["rule_id"], r["rows_failed"]) for r in found.collect()] == [("D", 1), ("C", 1), ("B", 2), ("A", 0)]
