from datetime import date
from decimal import Decimal

from ledgerflow.operators import products as D
from ledgerflow.operators import reports as R

CLAIM = ("claim_id string, policy_id string, party_id string, line_of_business string, "
         "region string, loss_date date, report_date date, claim_status string, "
         "cause_of_loss string, incurred_amount decimal(18,2), paid_amount decimal(18,2), "
         "reserve_amount decimal(18,2), currency string, fraud_score double, "
         "fraud_flag boolean, litigation_flag boolean, report_lag_days int")
FNOL = "fnol_id string, claim_id string, notified_date date, channel string, catastrophe_flag boolean"
PARTY = "party_id string, legal_name string, kyc_risk_rating string"


def _claim(cid, incurred, score=None, fraud=False, lit=False, lag=0, status="OPEN"):
    return (cid, "P", "Y", "Property", "US", date(2024, 1, 1), date(2024, 1, 2), status, "Fire",
            None if incurred is None else Decimal(incurred), Decimal("0"), Decimal("0"), "USD",
            score, fraud, lit, lag)


def test_severity_bands_and_first_notice(spark):
    claims = spark.createDataFrame([
        _claim("A", "999999.99"), _claim("B", "1000000"), _claim("C", "10000000"),
        _claim("D", None, status="REOPENED"), _claim("E", "5", status="Open")], CLAIM)
    fnol = spark.createDataFrame([
        ("F2", "A", date(2024, 1, 3), "EMAIL", False), ("F1", "A", date(2024, 1, 3), "PHONE", True),
        ("F0", "A", None, "PORTAL", False), ("F9", "B", None, "BROKER", False)], FNOL)
    party = spark.createDataFrame([("Y", "Insured Ltd", "LOW")], PARTY)
    fact = {r["claim_id"]: r for r in D.fact_claim(claims, fnol, party).collect()}
    assert [fact[c]["severity_band"] for c in "ABCD"] == ["ATTRITIONAL", "LARGE", "SEVERE", "ATTRITIONAL"]
    assert (fact["A"]["channel"], fact["A"]["catastrophe_flag"]) == ("PHONE", True)
    assert fact["B"]["channel"] == "BROKER" and fact["C"]["channel"] is None
    assert fact["D"]["is_open"] and not fact["E"]["is_open"]
    assert fact["A"]["insured_name"] == "Insured Ltd" and fact["A"]["accident_year"] == 2024


def test_triage_boundaries(spark):
    claims = spark.createDataFrame([
        _claim("lag60", "1", lag=60), _claim("lag61", "1", lag=61, score=0.549),
        _claim("p2", "1", fraud=True, score=0.55), _claim("p1", "1", lit=True, score=0.75),
        _claim("nul", "1", fraud=True, score=None)], CLAIM)
    fnol = spark.createDataFrame([], FNOL)
    party = spark.createDataFrame([], PARTY)
    triage = {r["claim_id"]: r["triage_priority"] for r in
              D.fraud_triage(D.fact_claim(claims, fnol, party)).collect()}
    assert triage == {"lag61": "P3", "p2": "P2", "p1": "P1", "nul": "P3"}


def _tb(spark, rows):
    return spark.createDataFrame(
        [(cat, "Property", "US", "2024-01", Decimal(v)) for cat, v in rows],
        "gl_category string, line_of_business string, region string, posting_period string, "
        "balance decimal(28,2)")


def test_finance_ratios(spark):
    fin = R.finance_report(_tb(spark, [("REVENUE", "1000"), ("EXPENSE", "150"), ("LOSS", "400"),
                                       ("RESERVE", "200")])).collect()[0]
    assert fin["underwriting_result"] == Decimal("250.00")
    assert (fin["loss_ratio"], fin["expense_ratio"], fin["combined_ratio"]) == (0.6, 0.15, 0.75)


def test_zero_premium_gives_null_ratios(spark):
    fin = R.finance_report(_tb(spark, [("LOSS", "400")])).collect()[0]
    assert fin["premium_revenue"] == Decimal("0.00")
    assert fin["loss_ratio"] is None and fin["combined_ratio"] is None


def test_kpis_are_ratios_of_sums(spark):
    tb = _tb(spark, [("REVENUE", "1000"), ("EXPENSE", "150"), ("LOSS", "400"), ("RESERVE", "200")])
    k = R.finance_kpis(R.finance_report(tb)).collect()[0]
    assert k["claims_cost"] == Decimal("600.00") and k["combined_ratio"] == 0.75


def test_lookups_of_a_fact_read_only_the_columns_it_holds(spark, tmp_path):
    spark.createDataFrame([(*_claim("A", "5"), "2025-09-01")], CLAIM + ", extract_ts string") \
        .write.parquet(f"{tmp_path}/claim")
    fact = D.fact_claim(spark.read.parquet(f"{tmp_path}/claim"), spark.createDataFrame([], FNOL),
                        spark.createDataFrame([("Y", "Insured Ltd", "LOW")], PARTY))
    assert fact.first()["insured_name"] == "Insured Ltd"
    assert "extract_ts" not in fact._jdf.queryExecution().sparkPlan().toString()
