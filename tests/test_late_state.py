"""The state that late batches build up: two writers, folding, kept positions, odd delivery dates."""
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import late as L
from ledgerflow.operators import products as D
from ledgerflow.plans.pipeline import Pipeline
from ledgerflow.schemas import RAW_SCHEMAS
from ledgerflow.streaming.late_claims import apply_micro_batch


@pytest.fixture(scope="module")
def base(spark, data_dir, tmp_path_factory):
    p = Pipeline(spark, f"{data_dir}/sf0.001", root=str(tmp_path_factory.mktemp("late-state")))
    p.ledger()
    return p


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def state(p):
    return [p.current_claims(), p.current_fact_claim(), p.current_triage(), p.late_log().drop("logged_at"),
            p.current_gl().drop("_posted_at"), p.claim_positions()]


@pytest.fixture(scope="module")
def applied(base):
    """All batches, never folded."""
    p = base.fork("late-plain")
    for booking in p.booking_dates():
        assert p.apply_late_batch(booking)
    return p


def test_two_writers_post_a_date_once(base, monkeypatch):
    slow, fast = base.fork("late-shared"), base.fork("late-shared")
    first, second = base.booking_dates()[:2]
    assert slow.commits() == fast.commits() == []
    write = slow._write_batch

    def overtaken(booking, rows):
        commit = write(booking, rows)
        if not fast.commits():
            assert fast.apply_late_batch(first)
        return commit
    monkeypatch.setattr(slow, "_write_batch", overtaken)
    assert slow.apply_late_batch(first) is False
    assert [c["batch_id"] for c in slow.commits()] == [L.batch_id_for(first)]
    assert slow.apply_late_batch(second) and fast.apply_late_batch(second) is False
    assert same(slow.current_gl(), fast.current_gl())
    assert [c["batch_seq"] for c in fast.commits()] == [1, 2]


def test_folding_changes_no_result_and_bounds_what_is_read(base, applied):
    folded = base.fork("late-folded")
    folded.fold_after = 2
    for booking in folded.booking_dates():
        assert folded.apply_late_batch(booking)
    assert len(folded.commits()) == 3 and [c["batch_seq"] for c in folded._unfolded()] == [3]
    for ours, plain in zip(state(folded), state(applied)):
        assert same(ours, plain)
    assert folded.fold_batches() and not folded.fold_batches()
    again = base.fork("late-folded")
    assert again._unfolded() == []
    for ours, plain in zip(state(again), state(applied)):
        assert same(ours, plain)
    assert not again.apply_late_batch(again.booking_dates()[0])
    assert same(L.ledger_history(again.current_gl()), L.ledger_history(applied.current_gl()))
    folders = {f.rsplit("/", 2)[0] for f in again.journals().inputFiles()}
    assert len(folders) == 1


def test_a_folding_that_breaks_off_leaves_the_earlier_version(base, monkeypatch):
    p = base.fork("late-broken")
    first, second = p.booking_dates()[:2]
    p.apply_late_batch(first)
    before = p.current_claims().count()

    def lost(*_):
        raise RuntimeError("lost")
    with monkeypatch.context() as m:
        m.setattr(p.store, "publish_once", lost)
        with pytest.raises(RuntimeError):
            p.fold_batches()
    assert len(p._unfolded()) == 1 and p.current_claims().count() == before
    assert p.fold_batches() and p.apply_late_batch(second)


def test_positions_equal_the_whole_ledger_and_its_lines_are_not_read(applied):
    assert same(applied.claim_positions(), L.condensed_lines(applied.current_gl()))
    some = applied.current_claims().select("claim_id").limit(20)
    assert not any("ledger/base" in f for f in applied.claim_positions(some).inputFiles())
    found = L.ledger_positions(L.required_postings(applied.current_claims()), applied.claim_positions())
    touched = applied.late_log().select("claim_id").distinct()
    assert found.join(touched, "claim_id", "left_semi").filter("difference <> 0").isEmpty()
    assert found.filter("difference <> 0 and required >= 0").isEmpty()


def test_positions_in_several_folders(base, monkeypatch):
    monkeypatch.setattr("ledgerflow.plans.pipeline.POSITION_CLAIMS", 50)
    p = base.fork("late-dealt")
    first, second = p.booking_dates()[:2]
    assert p.apply_late_batch(first) and p.fold_batches()
    assert p._version("claim_positions").select("folder").distinct().count() > 3
    assert p.apply_late_batch(second)
    assert same(p.claim_positions(), L.condensed_lines(p.current_gl()))


def test_claim_fact_and_triage_equal_a_full_rebuild(applied):
    claims = applied.current_claims()
    facts = D.fact_claim(claims, applied.clean("fnol"), applied.clean("party"))
    assert same(applied.current_fact_claim(), facts)
    assert same(applied.current_triage(), D.fraud_triage(facts))


def late_facts(spark, rows):
    """Made-up late facts: (claim_id, extract_ts) with the same policy and amounts."""
    schema = RAW_SCHEMAS["late_claim"]
    known = {"line_of_business": "Cyber", "region": "US", "currency": "USD", "claim_status": "OPEN",
             "loss_date": "2025-09-01", "report_date": "2025-10-05", "incurred_amount": 5.0,
             "paid_amount": 2.0, "reserve_amount": 3.0, "source_system": "S"}
    return spark.createDataFrame(
        [tuple(({"claim_id": i, "extract_ts": ts} | known).get(n) for n in schema.names) for i, ts in rows], schema)


def test_a_harmless_revision_takes_a_claim_off_the_triage(base, spark):
    p = base.fork("late-harmless")
    listed = p.current_triage().select("claim_id").orderBy("claim_id").first()[0]
    day = date(2025, 10, 15)
    revised = late_facts(spark, [(listed, f"{day}")]).withColumns(
        {"fraud_score": F.lit(0.0), "fraud_flag": F.lit(False), "litigation_flag": F.lit(False)})
    assert p.apply_late_batch(day, revised)
    facts = p.current_fact_claim()
    assert facts.filter(F.col("claim_id") == listed).first()["incurred_amount"] == 5
    assert same(p.current_triage(), D.fraud_triage(facts))
    assert p.current_triage().filter(F.col("claim_id") == listed).isEmpty()


def test_dates_without_leading_zeros_and_undated_facts(base, spark, monkeypatch):
    rows = [("NEW1", "2025-11-5"), ("NEW2", "2025-11-05T10:00:00"), ("NEW3", "2025-11-15"),
            ("NEW1", "2025-11-15"), ("NEW4", None), ("NEW5", "soon")]
    facts = late_facts(spark, rows)
    batch, stream = base.fork("late-odd-batch"), base.fork("late-odd-stream")
    monkeypatch.setattr(batch, "raw", lambda entity: facts)
    days = [date(2025, 11, 5), date(2025, 11, 15)]
    assert batch.booking_dates() == days
    monkeypatch.setattr("ledgerflow.plans.pipeline.with_source_file", lambda df: df)
    for day in days:
        assert batch.apply_late_batch(day)
    batch.quarantine_undated(facts)
    assert apply_micro_batch(stream, facts) == 2
    for p in (batch, stream):
        claims = p.current_claims().filter(F.col("claim_id").startswith("NEW")).collect()
        assert {r["claim_id"]: r["_booking_date"].day for r in claims} == {"NEW1": 15, "NEW2": 5, "NEW3": 15}
        p.fork(p.late_root).quarantine_undated(facts)  # as when the state folder is opened again
        assert sorted(r["claim_id"] for r in p.undated().collect()) == ["NEW4", "NEW5"]
