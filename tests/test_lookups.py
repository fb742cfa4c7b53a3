"""Lookup extracts keep the newest row of every key, null values included."""
from ledgerflow.plans.queries import conform_conformance_rule, conform_reserve_factor


def test_newest_extract_of_each_lookup_row(spark, tmp_path):
    spark.createDataFrame([("F1", 1.5, "2025-01-01T00:00:00"), ("F1", None, "2025-02-01T00:00:00"),
                           ("F2", 1.1, "2025-01-01T00:00:00")],
                          "factor_id string, ldf double, extract_ts string") \
        .write.parquet(f"{tmp_path}/reserve_factor.parquet")
    spark.createDataFrame([("R1", "HIGH", "2025-01-01T00:00:00"), ("r1", "low", "2025-01-01T00:00:00"),
                           ("R1", " high", "2025-03-01T00:00:00")],
                          "rule_id string, severity string, extract_ts string") \
        .write.parquet(f"{tmp_path}/conformance_rule.parquet")
    factors = {r["factor_id"]: r["ldf"] for r in conform_reserve_factor(spark, str(tmp_path)).collect()}
    assert factors == {"F1": None, "F2": 1.1}
    rules = {r["rule_id"]: r["severity"] for r in conform_conformance_rule(spark, str(tmp_path)).collect()}
    assert rules == {"R1": " high", "r1": "low"}
