from pyspark.sql import functions as F

from ledgerflow.operators.quality import (
    EMAIL_PATTERN,
    MEDIUM,
    SUITE,
    Rule,
    flag_rows,
    key_rule,
    number,
    rule_metrics,
    split_quarantine,
)

RULES = [
    key_rule("id", "has an id"),
    Rule("R_AMT", "RANGE", "amount", "small", number(lambda v: v.between(0, 10))),
    Rule("S_STATUS", "IN_SET", "status", "known", lambda v: v.isin("A", "B"), MEDIUM),
    Rule("E_MAIL", "REGEX", "email", "an address", lambda v: v.rlike(EMAIL_PATTERN), MEDIUM),
    Rule("REF_P", "REFERENTIAL", "parent_id", "has a parent", parent=("parent", "pid")),
]


def _rows(spark):
    return spark.createDataFrame([
        ("1", 5.0, "A", "a@b.co", "P1"),
        ("2", None, None, None, None),
        (None, 11.0, "a", "bad@", "P9"),
        ("4", 0.0, "B", "x@y.z", "P2"),
    ], "id string, amount double, status string, email string, parent_id string")


def test_null_fails_every_rule_but_reference(spark):
    parent = spark.createDataFrame([("P1",), ("P2",)], "pid string")
    flagged = flag_rows(_rows(spark), RULES, {"parent": parent})
    got = {r["id"]: (r["_dq_failed_rules"], r["_dq_status"]) for r in flagged.collect()}
    assert got["1"] == ("", "PASS")
    assert got["2"] == ("R_AMT,S_STATUS,E_MAIL", "FAIL")
    assert got[None] == ("NN_id,R_AMT,S_STATUS,E_MAIL,REF_P", "FAIL")
    assert got["4"] == ("", "PASS")


def test_medium_failures_are_listed_but_keep_the_row(spark):
    rules = [RULES[0], Rule("S", "IN_SET", "status", "is A", lambda v: v.isin("A"), MEDIUM)]
    flagged = flag_rows(_rows(spark).filter(F.col("id") == "4"), rules)
    row = flagged.collect()[0]
    assert (row["_dq_failed_rules"], row["_dq_status"]) == ("S", "PASS")


def test_quarantine_split_is_a_partition_of_the_input(spark):
    parent = spark.createDataFrame([("P1",), ("P2",)], "pid string")
    flagged = flag_rows(_rows(spark), RULES, {"parent": parent})
    clean, quarantine = split_quarantine(flagged)
    assert clean.count() + quarantine.count() == 4
    assert "_dq_status" not in clean.columns
    assert set(r["id"] for r in clean.collect()) == {"1", "4"}
    all_clean, none = split_quarantine(flagged, enabled=False)
    assert all_clean.count() == 4 and none.count() == 0


def test_rule_metrics_counts_each_rule_once(spark):
    parent = spark.createDataFrame([("P1",), ("P2",)], "pid string")
    flagged = flag_rows(_rows(spark), RULES, {"parent": parent})
    m = {r["rule_id"]: r for r in rule_metrics(flagged, "t", RULES).collect()}
    assert m["NN_id"]["rows_failed"] == 1 and m["NN_id"]["rows_evaluated"] == 4
    assert m["R_AMT"]["rows_failed"] == 2 and m["R_AMT"]["fail_rate"] == 0.5
    assert m["REF_P"]["rows_failed"] == 1 and not m["REF_P"]["passed"]


def test_rule_metrics_on_empty_input(spark):
    empty = _rows(spark).filter(F.lit(False))
    flagged = flag_rows(empty, RULES[:2])
    m = rule_metrics(flagged, "t", RULES[:2]).collect()
    assert all(r["rows_evaluated"] == 0 and r["fail_rate"] == 0.0 and r["passed"] for r in m)


def test_suite_shape():
    ids = [(entity, r.rule_id) for entity, rules in SUITE.items() for r in rules]
    assert len(ids) == len(set(ids)) == 30
    assert sum(1 for rules in SUITE.values() for r in rules if r.severity == "MEDIUM") == 8
    assert all(rules[0].rule_type == "NOT_NULL" for rules in SUITE.values())


def test_references_are_checked_without_moving_the_rows(spark):
    claims = spark.createDataFrame([("c1", "p1"), ("c2", "p2"), ("c3", None), ("c4", "p2")],
                                   "claim_id string, policy_id string")
    policies = spark.createDataFrame([("p1",), (None,)], "policy_id string")
    rules = [rule for rule in SUITE["claim"] if rule.parent]

    def flags(**how):
        return flag_rows(claims, rules, {"policy": policies}, **how)
    expected = [("c1", "PASS"), ("c2", "FAIL"), ("c3", "PASS"), ("c4", "FAIL")]
    for how in ({}, {"raw": claims}, {"raw": claims, "max_absent": 0}):
        assert sorted((r["claim_id"], r["_dq_status"]) for r in flags(**how).collect()) == expected
    plan = flags(raw=claims)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "_salt" not in plan
