"""Histories, ledger evidence, earned premium, party matches and producer scores by value."""
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.history import claim_history, posted_sources
from ledgerflow.operators.matching import party_matching
from ledgerflow.operators.premium import earned_premium
from ledgerflow.operators.scorecard import producer_scorecard
from ledgerflow.plans import queries as Q
from ledgerflow.schemas import RAW_SCHEMAS
from ledgerflow.sources.tables import repeated_keys


def claims(spark, *rows):
    """Raw claims from (claim_id, paid_amount, extract_ts)."""
    names = RAW_SCHEMAS["claim"].fieldNames()
    return spark.createDataFrame([tuple({"claim_id": c, "paid_amount": p, "extract_ts": t}.get(n)
                                        for n in names) for c, p, t in rows], RAW_SCHEMAS["claim"])


def test_versions_follow_each_other_and_conflicts_share_a_span(spark):
    first = claims(spark, ("C1", 1.0, "2025-01"), ("C1", 1.0, "2025-01"), ("C1", 2.0, "2025-02"),
                   ("C1", 3.0, "2025-02"), (None, 9.0, "2025-01"))
    later = claims(spark, ("C1", 1.0, "2025-01"), ("C1", 2.0, "2025-03"), ("C2", None, "2025-03"))
    rows = claim_history(first, later).select("claim_id", "paid_amount", "valid_from", "valid_to",
                                              "is_conflicting").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("C1", D("1.00"), "2025-01", "2025-02", False), ("C1", D("2.00"), "2025-02", "2025-03", True),
        ("C1", D("3.00"), "2025-02", "2025-03", True), ("C1", D("2.00"), "2025-03", None, False),
        ("C2", None, "2025-03", None, False)], key=str)


def test_premium_is_earned_by_day_and_no_cent_is_lost(spark):
    policy = spark.createDataFrame([
        ("L", "R", date(2024, 1, 31), date(2024, 3, 2), D("1.00")),  # 1, 29 and 1 of 31 days
        ("L", "R", date(2024, 2, 10), None, D("5.00")),
        ("L", "R", None, date(2024, 3, 2), D("7.00")),
        ("L", "R", date(2024, 2, 1), date(2024, 3, 1), D("-1.00"))],
        "line_of_business string, region string, inception_date date, expiry_date date, "
        "gross_written_premium decimal(18,2)")
    rows = {r.period: tuple(map(str, r[3:])) for r in earned_premium(policy).collect()}
    assert rows == {None: ("7.00", "7.00", "0.00"), "2024-01": ("1.00", "0.03", "0.97"),
                    "2024-02": ("5.00", "5.94", "0.03"), "2024-03": ("0.00", "0.03", "0.00")}


def test_parties_match_through_chains_but_not_by_name_alone(spark):
    # Invented people; "d" is reachable from "a" only through "b" and "c".
    party = spark.createDataFrame([
        ("a", "Ann Lee", "1", None, None, None), ("b", " ann  LEE ", "1", "x@y.z", None, None),
        ("c", "Ann Lee", "2", "X@Y.Z", "55", None), ("d", "Ann Lee", "3", None, " 55", None),
        ("e", "Ann Lee", "4", "no mail", "", None), ("f", "Ann Lee", "5", "no mail", "", None),
        ("g", None, " ", "x@y.z", "55", None), ("h", None, " ", "x@y.z", "55", None)],
        "party_id string, legal_name string, tax_id string, email string, phone string, "
        "date_of_birth date")
    kyc = party.select("party_id", F.when(F.col("party_id") == "d", True).alias("kyc_review_required"))
    got = {r[0]: tuple(r[1:]) for r in party_matching(party, kyc).collect()}
    assert got == {**{p: ("a", 4, True) for p in "abcd"}, **{p: (p, 1, False) for p in "efgh"}}


def test_producers_without_business_and_business_without_producer_appear(spark):
    money = "decimal(18,2)"
    producer = spark.createDataFrame([("P1", "One", D("0.105")), ("P2", "Two", D("0.200"))],
                                     "producer_id string, producer_name string, commission_rate decimal(6,3)")
    quote = spark.createDataFrame([("P1", "BOUND"), ("P1", None), (None, "BOUND")],
                                  "producer_id string, quote_status string")
    policy = spark.createDataFrame([("A", "P1", D("10.10")), ("B", "P1", None), ("C", "P9", D("4.00"))],
                                   f"policy_id string, producer_id string, gross_written_premium {money}")
    fee = spark.createDataFrame([("A", "BROKER_COMMISSION", D("1.00")), ("A", "TAX", D("5.00")),
                                 ("B", "BROKER_COMMISSION", D("0.50"))],
                                f"policy_id string, fee_type string, amount {money}")
    claim = spark.createDataFrame([("C", D("1.00")), ("C", D("2.00")), (None, D("9.00"))],
                                  f"policy_id string, incurred_amount {money}")
    rows = {r[0]: tuple(None if v is None else str(v) for v in r[1:])
            for r in producer_scorecard(producer, quote, policy, fee, claim).collect()}
    assert rows == {
        "P1": ("One", "2", "1", "2", "10.10", "1.50", "1.06", "0.44", "0.00", "0.0"),
        "P2": ("Two", "0", "0", "0", "0.00", "0.00", "0.00", "0.00", "0.00", None),
        "P9": (None, "0", "0", "1", "4.00", "0.00", None, None, "3.00", "0.75"),
        None: (None, "1", "1", "0", "0.00", "0.00", None, None, "0.00", None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_ledger_line_has_one_source(spark, data_dir, folder):
    raw = f"{data_dir}/{folder}"
    trace = Q.ledger_source_trace(spark, raw).cache()
    p = Q.pipeline_for(spark, raw)
    assert trace.count() == p.current_gl().count()
    assert trace.filter("extract_ts is null and source_system is null").isEmpty()
    keys = ["source_entity", "source_key", "account_code", "batch_id", "origin_period"]
    assert trace.groupBy(*keys).count().filter("count > 1").isEmpty()
    # Base lines are posted at their raw amount.
    assert trace.filter("batch_id is null and not (amount <=> cast(source_amount as decimal(18,2)))").isEmpty()
    booked = trace.groupBy("account_code", "posting_period").agg(F.sum("amount").alias("a"))
    balance = p.current_tb().groupBy("account_code", "posting_period").agg(F.sum("balance").alias("a"))
    assert booked.exceptAll(balance).isEmpty() and balance.exceptAll(booked).isEmpty()


def test_scorecards_cover_all_quotes_and_policies(spark, data_dir):
    raw = f"{data_dir}/odd"
    p = Q.pipeline_for(spark, raw)
    total = Q.producer_scorecard(spark, raw).agg(F.sum("quotes"), F.sum("policies"), F.sum("premium")).first()
    policies = p.clean("policy").agg(F.count("*"), F.sum("gross_written_premium")).first()
    assert tuple(total) == (p.clean("quote").count(), *policies)


def test_sources_are_found_without_moving_rows_that_occur_once(spark):
    fees = spark.createDataFrame(
        [("F1", 1.0, "a", "2025-01-01"), ("F1", 2.0, "b", "2025-01-02"), ("F2", 3.0, "a", "2025-01-01"),
         (None, 4.0, "a", "2025-01-01")], "fee_id string, amount double, source_system string, extract_ts string")
    checked = spark.createDataFrame([("F1", ""), ("F2", "DQ_fee_amount")], "fee_id string, _dq_failed_rules string")
    moved = posted_sources("policy_fee", fees, checked)
    stays = posted_sources("policy_fee", fees, checked, repeated_keys(fees, "fee_id"))
    assert sorted(map(str, stays.collect())) == sorted(map(str, moved.collect())) and stays.count() == 2
    assert "LeftAnti" in stays._jdf.queryExecution().sparkPlan().toString()


def test_extracts_are_checked_again_with_known_repeated_keys(spark, data_dir):
    p = Q.pipeline_for(spark, f"{data_dir}/sf0.001")
    p.organized()
    assert p.repeated_keys("claim") is p.repeated_keys("claim")


def test_checked_rows_are_written_as_they_come(spark, data_dir):
    p = Q.pipeline_for(spark, f"{data_dir}/sf0.001")
    assert not any("_dq_status=" in file for file in p.flagged("claim").inputFiles())
