from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import controls as A

PAIRS = "entity string, control_column string, file_count bigint, source_row_count bigint, " \
        "source_control_total decimal(38,10), target_row_count bigint, " \
        "target_control_total decimal(38,10)"


def _pairs(spark, rows):
    return spark.createDataFrame(
        [(e, "amount", 1, sn, None if st is None else Decimal(st), tn,
          None if tt is None else Decimal(tt)) for e, sn, st, tn, tt in rows], PAIRS)


CASES = [
    ("same", 3, "60.00", 3, "60.00"),
    ("cent_off", 3, "60.00", 3, "59.99"),
    ("row_lost", 3, "60.00", 2, "60.00"),
    ("emptied", 3, "60.00", 0, None),
    ("empty_source", 0, None, 0, None),
]


def test_balance_statuses(spark):
    got = {r["entity"]: r["status"] for r in A.balance(_pairs(spark, CASES)).collect()}
    assert got == {"same": "SUCCESS", "cent_off": "WARN", "row_lost": "FAILED",
                   "emptied": "FAILED", "empty_source": "FAILED"}


def test_tolerance_relative_to_source(spark):
    got = {r["entity"]: r["status"] for r in A.balance(_pairs(spark, CASES), 0.001).collect()}
    assert got["cent_off"] == "SUCCESS"


def test_exceptions_per_case(spark):
    exc = A.control_exceptions(A.balance(_pairs(spark, CASES)), "R", "raw")
    got = {}
    for r in exc.collect():
        got.setdefault(r["entity"], set()).add(r["control_name"])
    assert "same" not in got
    assert got["cent_off"] == {"CONTROL_TOTAL_BALANCE"}
    assert got["row_lost"] == {"ROW_COUNT_BALANCE"}
    assert got["emptied"] == {"EMPTY_INGESTION", "ROW_COUNT_BALANCE", "CONTROL_TOTAL_BALANCE"}
    assert got["empty_source"] == {"EMPTY_INGESTION"}


def test_message_lists_breaches(spark):
    rows = {r["entity"]: r["message"] for r in A.balance(_pairs(spark, CASES)).collect()}
    assert rows["same"] == "balanced"
    assert "target is empty" in rows["emptied"] and "; " in rows["emptied"]


def test_gate_raises_once_naming_every_failed_entity(spark):
    balanced = A.balance(_pairs(spark, CASES))
    with pytest.raises(A.IngestionGateError) as err:
        A.control_gate(balanced)
    assert err.value.entities == ["emptied", "empty_source", "row_lost"]
    A.control_gate(balanced.filter(F.col("status") != "FAILED"))


def test_profile_sums_exactly(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,), (0.3,)], "amount double")
    row = A.control_profile(df, "x", "amount", None).collect()[0]
    assert row["row_count"] == 4 and row["control_total"] == Decimal("0.6")
