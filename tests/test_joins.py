from pyspark.sql import functions as F

from ledgerflow.functions import joins as J
from ledgerflow.functions.joins import bounded_broadcast, hot_keys, skew_safe_lookup


def _frames(spark):
    # One policy holds most fee rows, as a fleet policy does.
    fees = spark.range(0, 500).select(
        F.concat(F.lit("F"), F.col("id").cast("string")).alias("fee_id"),
        F.when(F.col("id") % 10 < 7, F.lit("HOT")).otherwise(
            F.concat(F.lit("P"), (F.col("id") % 13).cast("string"))).alias("policy_id"))
    fees = fees.unionByName(spark.createDataFrame([("F-null", None)], "fee_id string, policy_id string"))
    policies = spark.createDataFrame(
        [("HOT", "Marine")] + [(f"P{i}", "Cyber") for i in range(12)],
        "policy_id string, line_of_business string")
    return fees, policies


def test_salted_lookup_equals_plain_join(spark):
    fees, policies = _frames(spark)
    # The fleet policy has 350 fees, every other at most 15; salt values follow.
    assert [tuple(r) for r in hot_keys(fees, "policy_id", threshold=100).collect()] == [("HOT", 14)]
    several = {r["_hot_key"]: r["_salts"] for r in hot_keys(fees, "policy_id", threshold=10).collect()}
    assert len(several) > 1 and several.pop("HOT") == 140 and set(several.values()) <= {4, 5, 6}
    salted = skew_safe_lookup(fees, policies, "policy_id", threshold=10)
    plain = fees.join(policies, "policy_id", "left")
    assert salted.columns == plain.columns
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    assert salted.count() == fees.count()


def test_salted_inner_lookup_drops_orphans(spark):
    fees, policies = _frames(spark)
    salted = skew_safe_lookup(fees, policies, "policy_id", how="inner", threshold=100)
    assert salted.count() == fees.join(policies, "policy_id").count()


def test_bounded_broadcast_only_below_bound(spark):
    small = spark.range(10)
    assert bounded_broadcast(small, 10) is not small
    assert bounded_broadcast(small, 9) is small


def test_listed_keys_are_broadcast_even_if_spark_would_move_the_large_table(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "k string, v int")
    keys = spark.createDataFrame([("b",), ("b",), ("c",), (None,)], "k string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        for limit, moved in ((J.LISTED_KEYS, False), (2, True)):
            monkeypatch.setattr(J, "LISTED_KEYS", limit)
            listed, others = J.among(rows, keys, "k"), J.among(rows, keys, "k", how="left_anti")
            assert sorted(r["v"] for r in listed.collect()) == [2, 3]
            assert sorted(r["v"] for r in others.collect()) == [1, 4]
            plan = listed._jdf.queryExecution().sparkPlan().toString()
            assert ("SortMergeJoin" in plan) == moved
    finally:
        spark.conf.set(threshold, before)


def test_frequent_keys_of_a_stored_table_are_found_by_groups(spark):
    fees, _ = _frames(spark)
    for threshold in (1, 10, 100, 1000):
        found, expected = (sorted(map(tuple, hot_keys(fees, "policy_id", threshold, stored=s).collect()))
                           for s in (True, False))
        assert found == expected
    # Only keys of groups that are large enough are counted one by one.
    assert "LeftSemi" in hot_keys(fees, "policy_id", 10, stored=True)._jdf.queryExecution().sparkPlan().toString()
