"""End-to-end properties of the pipeline over the small test tables and their odd copy."""
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import late as L
from ledgerflow.operators.conform import conform
from ledgerflow.operators.ledger import trial_balance, trial_balance_by_origin
from ledgerflow.plans.pipeline import Pipeline
from ledgerflow.schemas import BASE_ENTITIES, ENTITY_KEYS
from ledgerflow.streaming.late_claims import run_late_claim_stream


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def pipe(request, spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp(f"state-{request.param}"))
    p = Pipeline(spark, f"{data_dir}/{request.param}", root=root)
    p.late()
    return p


def test_clean_and_quarantine_partition_the_conformed_rows(pipe):
    for entity in BASE_ENTITIES:
        key = ENTITY_KEYS[entity]
        conformed = conform(entity, pipe.raw(entity))
        clean, quarantined = pipe.clean(entity), pipe.quarantine(entity)
        assert clean.count() + quarantined.count() == conformed.count(), entity
        both = clean.select(key).intersect(quarantined.select(key))
        assert both.count() == 0, entity
        assert conformed.select(key).distinct().count() == conformed.count(), entity


def test_rejections_cascade_to_children(pipe):
    clean_policies = pipe.clean("policy").select("policy_id")
    orphan_claims = (pipe.clean("claim").filter(F.col("policy_id").isNotNull())
                     .join(clean_policies, "policy_id", "left_anti"))
    assert orphan_claims.count() == 0
    orphan_notices = pipe.clean("fnol").join(pipe.clean("claim").select("claim_id"), "claim_id",
                                             "left_anti").filter(F.col("claim_id").isNotNull())
    assert orphan_notices.count() == 0


def _total(df, col="balance"):
    return df.agg(F.sum(col)).collect()[0][0] or Decimal(0)


def test_booked_restated_and_ledger_totals_agree(pipe):
    gl = pipe.current_gl()
    assert _total(pipe.current_tb()) == _total(pipe.current_tbo()) == _total(gl, "amount")


def test_incremental_balances_equal_full_rebuild(pipe):
    gl = pipe.current_gl()
    assert pipe.current_tb().exceptAll(trial_balance(gl)).count() == 0
    assert trial_balance(gl).exceptAll(pipe.current_tb()).count() == 0
    assert pipe.current_tbo().exceptAll(trial_balance_by_origin(gl)).count() == 0
    assert trial_balance_by_origin(gl).exceptAll(pipe.current_tbo()).count() == 0


def test_ledger_position_per_claim_equals_required_amount(pipe):
    touched = pipe.late_log().select("claim_id").distinct()
    claims = pipe.current_claims().join(touched, "claim_id", "left_semi")
    required = L.required_postings(claims).groupBy("claim_id", "account_code").agg(
        F.sum("required").alias("required"))
    booked = (pipe.current_gl().filter(F.col("ref_type") == "CLAIM")
              .join(touched.withColumnRenamed("claim_id", "source_ref"), "source_ref", "left_semi")
              .groupBy(F.col("source_ref").alias("claim_id"), "account_code")
              .agg(F.sum("amount").alias("booked")))
    diff = required.join(booked, ["claim_id", "account_code"], "full_outer").filter(
        F.coalesce("required", F.lit(0)) != F.coalesce("booked", F.lit(0)))
    assert diff.count() == 0


def test_closed_months_never_change_and_replay_posts_nothing(pipe):
    for c in pipe.commits():
        check = pipe.store.read(f"{c['attempt']}/closed_check").collect()[0]
        assert check["unchanged"]
        assert c["lines_added"] == pipe.store.read(f"{c['attempt']}/journals").count()
    lines = pipe.current_gl().count()
    for booking in pipe.booking_dates():
        assert pipe.apply_late_batch(booking) is False
    assert pipe.current_gl().count() == lines


def test_base_lines_are_kept_unchanged_by_batches(pipe):
    base = pipe.base_gl()
    assert base.exceptAll(pipe.current_gl().filter(F.col("_batch_seq") == 0)).count() == 0


def test_stream_applies_the_same_journals(pipe):
    from ledgerflow.plans.ingestion import land

    forked = pipe.fork("late-stream-test")
    land(forked)
    run_late_claim_stream(forked, forked.store.path("landing/late_claim"))
    cols = ["batch_id", "claim_id", "account_code", "origin_period", "entry_type", "adjustment"]
    a, b = pipe.late_log().select(*cols), forked.late_log().select(*cols)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    run_late_claim_stream(forked, forked.store.path("landing/late_claim"))
    assert forked.late_log().count() == b.count()


def test_observed_rule_metrics_equal_a_second_full_run(pipe):
    pipe._stage("quality:DQ2", lambda: pipe.quality_run("DQ2"))
    cols = ["entity", "rule_id", "rule_type", "column_name", "severity", "rows_evaluated",
            "rows_failed", "fail_rate", "passed"]
    log = pipe.dq_log()
    first = log.filter(F.col("dq_run_id") == "DQ1").select(*cols)
    second = log.filter(F.col("dq_run_id") == "DQ2").select(*cols)
    assert first.count() == 30
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_in_memory_suite_matches_published_clean_tables(pipe):
    from ledgerflow.operators.conform import conform_entity
    from ledgerflow.operators.quality import quality_suite

    conformed = {e: conform(e, pipe.raw(e)) for e in BASE_ENTITIES}
    clean, quarantine, metrics = quality_suite(conformed)
    for e in ("policy", "claim", "fnol"):
        key = ENTITY_KEYS[e]
        a, b = clean[e].select(key), pipe.clean(e).select(key)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, e
    assert metrics.count() == 30
    c_clean, c_quarantine, _ = conform_entity("claim", pipe.raw("claim"),
                                              {"policy": pipe.clean("policy")})
    assert "_conformed_at" in c_clean.columns
    assert c_clean.count() == pipe.clean("claim").count()
    assert c_quarantine.count() == pipe.quarantine("claim").count()
