"""The base load's ledger lines."""
from datetime import date

from ledgerflow.operators import late as L
from ledgerflow.operators import ledger as G


def test_lines_dealt_by_month_are_the_same_and_derive_columns_afterwards(spark):
    source = "policy_id string, line_of_business string, region string, currency string, "
    policies = spark.sql("SELECT 'P1' policy_id, 'Marine' line_of_business, 'US' region, 'USD' currency, "
                         "10.0 gross_written_premium, DATE'2025-01-31' inception_date")
    fees = spark.createDataFrame([], source + "fee_id string, fee_type string, amount double, billed_date date")
    claims = spark.createDataFrame([], source + "claim_id string, paid_amount double, reserve_amount double, "
                                                "loss_date date, report_date date")
    plain, dealt = (G.gl_detail(policies, fees, claims, by_month=m).drop("_posted_at") for m in (False, True))
    assert dealt.collect() == plain.collect()
    line = dealt.first()
    assert (line["gl_id"], line["account_name"], line["gl_category"], line["origin_period"]) == (
        "POLICY-P1-4000-ORIGINAL-2025-01", "Gross Written Premium", "REVENUE", "2025-01")
    moved = dealt._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")[1]
    assert "gl_id" not in moved and "Gross Written Premium" not in moved


def test_positions_of_the_base_load_are_its_claim_lines_and_need_no_shuffle(spark):
    source = "policy_id string, line_of_business string, region string, currency string, "
    policies = spark.createDataFrame([("P1", "Marine", "US", "USD", 10.0, date(2025, 1, 31))],
                                     source + "gross_written_premium double, inception_date date")
    fees = spark.createDataFrame([], source + "fee_id string, fee_type string, amount double, billed_date date")
    claims = spark.createDataFrame(
        [("P1", "Marine", "US", "USD", "C1", 5.0, 7.0, date(2025, 2, 1), date(2025, 3, 1)),
         ("P1", "Marine", "US", None, "C2", 5.0, 0.0, None, date(2025, 3, 1))],
        source + "claim_id string, paid_amount double, reserve_amount double, loss_date date, report_date date")
    gl = G.gl_detail(policies, fees, claims)
    positions = L.base_positions(gl)
    assert positions.schema.simpleString() == L.condensed_lines(gl).schema.simpleString()
    assert sorted(map(str, positions.collect())) == sorted(map(str, L.condensed_lines(gl).collect()))
    assert positions.count() == 3
    assert "Exchange" not in positions._jdf.queryExecution().executedPlan().toString()


def test_lines_are_sorted_by_month_while_they_are_narrow(spark):
    source = "policy_id string, line_of_business string, region string, currency string, "
    policies = spark.createDataFrame([("P1", "Marine", "US", "USD", 10.0, date(2025, 1, 31))],
                                     source + "gross_written_premium double, inception_date date")
    fees = spark.createDataFrame(
        [("P1", "Marine", "US", "USD", "F1", "TAX", 3.0, date(2025, 1, 31)),
         ("P1", "Marine", "US", "USD", None, "BROKER_COMMISSION", 4.0, None),
         (None, None, None, None, "F2", "SURCHARGE", None, date(2025, 2, 1))],
        source + "fee_id string, fee_type string, amount double, billed_date date")
    claims = spark.createDataFrame(
        [("P1", "Marine", "US", None, "C1", 5.0, 7.0, date(2025, 2, 1), None)],
        source + "claim_id string, paid_amount double, reserve_amount double, loss_date date, report_date date")
    plain, dealt = (G.gl_detail(policies, fees, claims, by_month=m).drop("_posted_at") for m in (False, True))
    assert sorted(map(str, dealt.collect())) == sorted(map(str, plain.collect())) and plain.count() == 6
    ordered = dealt._jdf.queryExecution().optimizedPlan().toString().split("Sort [posting_period")
    assert len(ordered) == 2 and "gl_id" in ordered[0] and "gl_id" not in ordered[1]
