"""Late-batch steps and their impact on small inputs, worked out by hand."""
from datetime import date
from decimal import Decimal as D

from ledgerflow.operators import late as L
from ledgerflow.operators.ledger import trial_balance, trial_balance_by_origin
from ledgerflow.operators.reconciliation import source_to_ledger
from ledgerflow.schemas import GL_DETAIL, RAW_SCHEMAS
from ledgerflow.sources.tables import align_to_schema


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def ledger(spark, lines):
    """Ledger lines from (batch, category, booked month, origin month, amount)."""
    df = spark.createDataFrame(
        [(seq, f"B{seq}" if seq else None, cat, cat, posted, origin, D(amount))
         for seq, cat, posted, origin, amount in lines],
        "_batch_seq bigint, _batch_id string, gl_category string, account_code string, "
        "posting_period string, origin_period string, amount decimal(18,2)")
    return align_to_schema(df, GL_DETAIL)


BASE = [(0, "REVENUE", "2025-01", "2025-01", "100"), (0, "EXPENSE", "2025-01", "2025-01", "10"),
        (0, "LOSS", "2025-01", "2025-01", "50")]
FIRST = [(1, "LOSS", "2025-10", "2025-01", "5"), (1, "RESERVE", None, None, "3")]
SECOND = [(2, "RESERVE", "2025-10", "2025-01", "-2")]


def test_impact_of_each_batch_starts_where_the_last_one_ended(spark):
    base, journals = ledger(spark, BASE), ledger(spark, FIRST + SECOND)
    got = rows(L.impact_by_batch(trial_balance(base), trial_balance_by_origin(base), journals),
               "batch_id", "view", "period")
    assert got == [
        ("B1", "BOOKED", None, D("0.00"), D("3.00"), None, None, None, None),
        ("B1", "BOOKED", "2025-10", D("0.00"), D("5.00"), None, None, None, None),
        ("B1", "RESTATED", None, D("0.00"), D("3.00"), None, None, None, None),
        ("B1", "RESTATED", "2025-01", D("50.00"), D("55.00"), 0.5, 0.55, 0.6, 0.65),
        ("B2", "BOOKED", "2025-10", D("5.00"), D("3.00"), None, None, None, None),
        ("B2", "RESTATED", "2025-01", D("55.00"), D("53.00"), 0.55, 0.53, 0.65, 0.63)]


def test_impact_of_the_first_batch(spark):
    base, journals = ledger(spark, BASE), ledger(spark, FIRST)
    after = base.unionByName(journals)
    assert rows(L.booked_impact(trial_balance(base), trial_balance(after), journals),
                "posting_period") == [(None, D("0.00"), D("3.00"), None, None, None, None),
                                      ("2025-10", D("0.00"), D("5.00"), None, None, None, None)]
    assert rows(L.restatement_impact(trial_balance_by_origin(base), trial_balance_by_origin(after),
                                     journals)) == [
        ("2025-01", D("50.00"), D("55.00"), 0.5, 0.55), (None, D("0.00"), D("3.00"), None, None)]


def test_ledger_as_of_each_load_and_its_history(spark):
    gl = ledger(spark, BASE + FIRST + SECOND)
    assert rows(L.ledger_as_of(gl), "batch_seq") == [
        (0, 3, D("50.00")), (1, 5, D("58.00")), (2, 6, D("56.00"))]
    assert rows(L.ledger_history(gl, 2)) == [(2, "B2", "LATE_BATCH", 1), (1, "B1", "LATE_BATCH", 2)]
    assert rows(L.ledger_history(gl))[-1] == (0, None, "BASE_LOAD", 3)


def test_summaries_of_journals(spark):
    routed = spark.createDataFrame(
        [("LATE_ADJ", "5000", D("1.00")), ("LATE_ADJ", "5000", D("2.00")), ("LATE_ADJ", "5100", D("4.00"))],
        "entry_type string, account_code string, adjustment decimal(28,2)")
    assert rows(L.journal_summary(routed), "gl_category") == [
        ("LATE_ADJ", "LOSS", 2, D("3.00")), ("LATE_ADJ", "RESERVE", 1, D("4.00"))]
    log = spark.createDataFrame(
        [("B1", "LATE_ADJ", None, "C1", D("1.00")), ("B1", "LATE_ADJ", None, "C1", D("2.00"))],
        "batch_id string, entry_type string, late_type string, claim_id string, adjustment decimal(18,2)")
    assert rows(L.late_batch_summary(log)) == [("B1", "LATE_ADJ", None, 1, 2, D("3.00"))]


def test_a_changed_closed_month_is_noticed(spark):
    before = trial_balance(ledger(spark, BASE))
    after = trial_balance(ledger(spark, BASE + [(1, "LOSS", "2025-01", "2025-01", "1")]))
    def calendar(status):
        return spark.createDataFrame([("2025-01", status)], "posting_period string, status string")
    assert rows(L.closed_period_check(before, after, calendar("CLOSED"))) == [
        (1, 3, 3, D("160.00"), D("161.00"), False)]
    assert rows(L.closed_period_check(before, before, calendar("CLOSED")))[0][-1]
    assert rows(L.closed_period_check(before, after, calendar("OPEN"))) == [(0, 0, 0, None, None, True)]


def late_claims(spark, claims):
    """Late facts from (claim, policy, incurred, delivery time)."""
    known = {"claim_id": 0, "policy_id": 1, "incurred_amount": 2, "extract_ts": 3}
    names = RAW_SCHEMAS["late_claim"].fieldNames()
    return spark.createDataFrame(
        [tuple(c[known[n]] if n in known else None for n in names) for c in claims],
        RAW_SCHEMAS["late_claim"])


def test_late_facts_are_classified_and_screened(spark):
    batch = late_claims(spark, [
        ("new", "P1", 5.0, "2025-10-15"), ("new", "P1", 5.0, "2025-10-15"),
        ("known", None, 5.0, "2025-10-15"), ("orphan", "P9", 5.0, "2025-10-15"),
        ("refund", "P1", -5.0, "2025-10-15"), (None, "P1", 5.0, "2025-10-15")])
    known = spark.createDataFrame([("known",), ("other",)], "claim_id string")
    types = dict(rows(L.classify_late_facts(batch, known)))
    assert types == {"new": "LATE_REPORTED", "known": "DEVELOPMENT", "orphan": "LATE_REPORTED",
                     "refund": "LATE_REPORTED"}
    screened = L.screen_late_claims(batch, spark.createDataFrame([("P1",)], "policy_id string"))
    high = {r["claim_id"]: (r["_dq_status"], r["_dq_failed_rules"].split(",")[0])
            for r in screened.collect()}
    assert {c for c, (status, _) in high.items() if status == "PASS"} == {"new", "known"}
    assert (high["orphan"][1], high["refund"][1], high[None][1]) == (
        "CR003", "DQ_claim_incurred", "NN_claim_id")


def test_every_source_amount_is_accounted_for(spark):
    def frame(entity, named):
        names = RAW_SCHEMAS[entity].fieldNames()
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in named],
                                     RAW_SCHEMAS[entity])
    raw = {
        "policy": frame("policy", [
            {"policy_id": "P1", "gross_written_premium": 10.0, "extract_ts": "1"},
            {"policy_id": "P1", "gross_written_premium": 12.0, "extract_ts": "2"},
            {"policy_id": "P1", "gross_written_premium": 12.0, "extract_ts": "2"},
            {"policy_id": "P2", "gross_written_premium": -3.0, "extract_ts": "1"}]),
        "claim": frame("claim", [{"claim_id": "C1", "paid_amount": -1.0, "reserve_amount": 4.0}]),
        "policy_fee": frame("policy_fee", [
            {"fee_id": "F1", "fee_type": "TAX", "amount": -2.0},
            {"fee_id": "F2", "fee_type": "OTHER", "amount": 9.0}])}
    flagged = {
        "policy": spark.createDataFrame(
            [(D("12.00"), "PASS"), (D("-3.00"), "FAIL")],
            "gross_written_premium decimal(18,2), _dq_status string"),
        "claim": spark.createDataFrame(
            [(D("-1.00"), D("4.00"), "PASS")],
            "paid_amount decimal(18,2), reserve_amount decimal(18,2), _dq_status string"),
        "policy_fee": spark.createDataFrame(
            [("TAX", D("-2.00"), "PASS"), ("OTHER", D("9.00"), "PASS")],
            "fee_type string, amount decimal(18,2), _dq_status string")}
    gl = spark.createDataFrame([("4000", D("12.00")), ("6200", D("-2.00"))],
                               "account_code string, amount decimal(18,2)")
    zero = D("0.00")
    assert rows(source_to_ledger(raw, flagged, gl), "account_code") == [
        ("4000", D("31.00"), D("22.00"), D("-3.00"), zero, D("12.00"), zero),
        ("5000", D("-1.00"), zero, zero, D("-1.00"), zero, zero),
        ("5100", D("4.00"), zero, zero, zero, zero, D("4.00")),  # its ledger line is missing
        ("6100", zero, zero, zero, zero, zero, zero),
        ("6200", D("-2.00"), zero, zero, zero, D("-2.00"), zero)]
