"""Late facts applied as a stream: split deliveries, restarts and equality with batches."""
from pyspark.sql import functions as F

from ledgerflow.plans import queries as Q
from ledgerflow.plans.pipeline import Pipeline
from ledgerflow.streaming.late_claims import apply_micro_batch, run_late_claim_stream


def test_split_delivery_and_replay(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream-state"))
    deliveries = str(tmp_path_factory.mktemp("deliveries"))
    base = Pipeline(spark, f"{data_dir}/sf0.001", root=root)
    base.ledger()
    booking = base.booking_dates()[0]
    rows = base.raw("late_claim").filter(F.col("extract_ts").startswith(f"{booking:%Y-%m-%d}"))
    half = F.pmod(F.xxhash64("claim_id"), F.lit(2)) == 0
    # One booking date delivered as two files; the second lands after the first was booked.
    rows.filter(half).coalesce(1).write.mode("append").parquet(deliveries)
    streamed = base.fork("late-split")
    run_late_claim_stream(streamed, deliveries)
    rows.filter(~half | F.col("claim_id").isNull()).coalesce(1).write.mode("append").parquet(deliveries)
    run_late_claim_stream(streamed, deliveries)
    ids = [c["batch_id"] for c in streamed.commits()]
    assert ids[0] == f"{booking:%Y%m%d}_LATE" and len(ids) == 2 and ids[1].endswith("_LATE_2")

    batched = base.fork("late-whole")
    assert batched.apply_late_batch(booking)
    tb_stream, tb_batch = streamed.current_tb(), batched.current_tb()
    assert tb_stream.drop("posting_count").exceptAll(tb_batch.drop("posting_count")).count() == 0
    assert tb_batch.drop("posting_count").exceptAll(tb_stream.drop("posting_count")).count() == 0

    lines = streamed.current_gl().count()
    run_late_claim_stream(streamed, deliveries)
    replay = base.fork("late-split")
    for d in replay.booking_dates()[:1]:
        assert replay.apply_late_batch(d, streamed.store.read(
            f"{streamed.commits()[0]['attempt']}/raw").drop(
            "_ingested_at", "_bronze_batch", "_abc_run_id")) is False
    assert streamed.current_gl().count() == lines


def test_straggler_for_a_closed_month_is_booked_in_the_open_period(spark, data_dir,
                                                                     tmp_path_factory):
    root = str(tmp_path_factory.mktemp("straggler-state"))
    deliveries = str(tmp_path_factory.mktemp("straggler-deliveries"))
    p = Pipeline(spark, f"{data_dir}/sf0.001", root=root)
    first, second = p.booking_dates()[:2]
    rows = p.raw("late_claim")
    def on(d):
        return F.col("extract_ts").startswith(f"{d:%Y-%m-%d}")
    late_half = F.pmod(F.xxhash64("claim_id"), F.lit(2)) == 0
    # The first date arrives without half of its claims; the second date follows.
    rows.filter(on(first) & ~late_half).coalesce(1).write.mode("append").parquet(deliveries)
    rows.filter(on(second)).coalesce(1).write.mode("append").parquet(deliveries)
    run_late_claim_stream(p, deliveries)
    rows.filter(on(first) & late_half).coalesce(1).write.mode("append").parquet(deliveries)
    run_late_claim_stream(p, deliveries)
    commits = p.commits()
    assert [c["booking_date"] for c in commits] == [first, second, first]
    assert commits[-1]["batch_id"] == f"{first:%Y%m%d}_LATE_2"
    straggler = p.store.read(f"{commits[-1]['attempt']}/journals")
    months = {r[0] for r in straggler.filter(F.col("entry_type") == "PRIOR_PERIOD_ADJ")
              .select("posting_period").distinct().collect()}
    assert months <= {f"{second:%Y-%m}"}
    for c in commits:
        assert p.store.read(f"{c['attempt']}/closed_check").collect()[0]["unchanged"]


def test_stream_then_log_applies_nothing_twice(spark, data_dir, tmp_path_factory):
    from ledgerflow.plans.ingestion import land

    root = str(tmp_path_factory.mktemp("stream-only"))
    p = Pipeline(spark, f"{data_dir}/sf0.001", root=root)
    land(p)
    run_late_claim_stream(p, p.store.path("landing/late_claim"))
    ids = [c["batch_id"] for c in p.commits()]
    p.late_log().count()
    assert [c["batch_id"] for c in p.commits()] == ids
    p.late()
    assert [c["batch_id"] for c in p.commits()] == ids
    assert all(i.endswith("_LATE") for i in ids) and len(ids) == len(p.booking_dates())


def test_streamed_facts_without_a_delivery_date_are_quarantined(spark, tmp_path):
    p = Pipeline(spark, str(tmp_path / "raw"), root=str(tmp_path / "state"))
    batch = spark.createDataFrame([("C1", None), ("C2", "soon")], "claim_id string, extract_ts string")
    assert apply_micro_batch(p, batch) == 0
    kept = spark.read.parquet(f"{p.store.root}/late/undated-*")
    assert sorted((r["claim_id"], r["_dq_status"]) for r in kept.collect()) == [("C1", "FAIL"), ("C2", "FAIL")]


def test_queries_go_on_with_the_state_folder_that_the_session_names(spark, data_dir, tmp_path):
    raw = f"{data_dir}/sf0.001"
    spark.conf.set(Q.STATE_DIR, str(tmp_path))
    try:
        first = Q.continuous_late_claim_ingestion(spark, raw)
        before = Q.pipeline_for(spark, raw)
        applied = before.fork("late-stream").commits()
        Q._PIPELINES.clear()  # as in a new application
        again = Q.continuous_late_claim_ingestion(spark, raw)
        after = Q.pipeline_for(spark, raw)
        assert after is not before and after.store.root == before.store.root
        assert after.fork("late-stream").commits() == applied and len(applied) == 3
        assert sorted(first.collect(), key=str) == sorted(again.collect(), key=str)
    finally:
        spark.conf.unset(Q.STATE_DIR)


def test_impact_of_a_chosen_batch(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    each = Q.late_impact_by_batch(spark, raw).collect()
    second = sorted({r["batch_id"] for r in each})[1]
    for view, query in (("BOOKED", Q.booked_impact), ("RESTATED", Q.restatement_impact)):
        got = {(r[0], r["losses_before"], r["losses_after"], r["loss_ratio_after"])
               for r in query(spark, raw, batch=2).collect()}
        want = {(r["period"], r["losses_before"], r["losses_after"], r["loss_ratio_after"])
                for r in each if (r["batch_id"], r["view"]) == (second, view)}
        assert got and got <= want and (view == "RESTATED" or got == want)
