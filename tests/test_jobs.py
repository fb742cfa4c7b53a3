"""Jobs without a closed-form SQL statement, checked by round trips and direct properties."""
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import controls as A
from ledgerflow.operators import semantic as J
from ledgerflow.operators.ledger import PeriodCloseError, close_periods, register_periods
from ledgerflow.plans import ingestion as I
from ledgerflow.plans.pipeline import LedgerResetRequired, Pipeline
from ledgerflow.schemas import LANDED_ENTITIES, LINEAGE_COLUMNS, PERIOD_CONTROL
from ledgerflow.sources.raw import read_landed, stamp_lineage, with_source_file


@pytest.fixture(scope="module")
def pipe(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("jobs-state"))
    return Pipeline(spark, f"{data_dir}/odd", root=root)


def test_name_judge_knows_repeated_and_accented_letters(spark):
    names = {"aaaaaaaa": False, "Zzzzzz Ltd": False, "Naïma Rahal": True, "Test": False,
             "Testa Motors": True, "Unknown é": False}
    df = spark.createDataFrame([(n,) for n in names], "legal_name string")
    assert {r["legal_name"]: r["_verdict"]["ok"] for r in J.legal_name_judge()(df).collect()} == names


def test_landing_round_trip_is_the_raw_multiset(pipe):
    I.land(pipe)
    for e in LANDED_ENTITIES:
        raw = pipe.raw(e)
        back = read_landed(pipe.spark, pipe.store.path(f"landing/{e}"), e).select(*raw.columns)
        assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0, e
    counts = {r["entity"]: r["row_count"] for r in
              I.landing_counts(pipe).groupBy("entity").agg(F.sum("row_count").alias("row_count"))
              .collect()}
    assert counts == {e: pipe.raw(e).count() for e in LANDED_ENTITIES}


def test_lineage_changes_no_source_value(pipe):
    raw = pipe.raw("claim")
    stamped = stamp_lineage(with_source_file(raw), "B1", "R1")
    assert stamped.columns == raw.columns + list(LINEAGE_COLUMNS)
    assert stamped.filter(F.col("_source_file").isNull() | F.col("_ingested_at").isNull()).count() == 0
    back = stamped.select(*raw.columns)
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_faithful_load_balances_and_lossy_load_is_stopped(pipe):
    I.ingest(pipe, "R1")
    audit = I.audit_log(pipe).filter(F.col("abc_run_id") == "R1")
    assert {r["status"] for r in audit.collect()} == {"SUCCESS"}
    balanced = I.lossy_stand_in(pipe, "R2")
    failed = sorted(r["entity"] for r in balanced.filter(F.col("status") == "FAILED").collect())
    assert failed
    with pytest.raises(A.IngestionGateError) as err:
        A.control_gate(balanced)
    assert err.value.entities == failed
    exceptions = I.exception_log(pipe).filter(F.col("abc_run_id") == "R2")
    assert {r["entity"] for r in exceptions.collect()} >= set(failed)


def test_batch_balance_is_unchanged_by_replay(pipe):
    first = I.batch_balance(pipe).collect()
    for booking in pipe.booking_dates():
        assert pipe.apply_late_batch(booking) is False
    assert I.batch_balance(pipe).collect() == first
    assert {r["status"] for r in first} == {"SUCCESS"}


def test_reopened_state_resumes_and_refuses_a_rebuild(pipe, spark):
    pipe.late()
    lines = pipe.current_gl().count()
    again = Pipeline(spark, pipe.raw_dir, root=pipe.store.root)
    again.late()
    assert again.current_gl().count() == lines
    with pytest.raises(LedgerResetRequired):
        again.rebuild()
    fresh = again.rebuild(reset=True)
    assert fresh.store.root != again.store.root


def test_close_validates_booking_month(spark):
    months = spark.createDataFrame([("2025-08",), ("2025-09",), ("2025-10",)], "posting_period string")
    cal = register_periods(spark.createDataFrame([], PERIOD_CONTROL), months)
    at = datetime(2025, 10, 15, 8)
    with pytest.raises(PeriodCloseError):
        close_periods(cal, "2025-10", "2025-10", "controller", at)
    closed = close_periods(cal, "2025-09", "2025-10", "controller", at)
    with pytest.raises(PeriodCloseError):
        close_periods(closed, "2025-10", "2025-10", "controller", at)
    status = {r["posting_period"]: r["status"] for r in closed.collect()}
    assert status == {"2025-08": "CLOSED", "2025-09": "CLOSED", "2025-10": "OPEN"}
    again = register_periods(closed, months)
    assert sorted(again.collect()) == sorted(closed.collect())


def test_name_judge_flags_placeholders_only(spark):
    # Made-up party names for the test.
    names = ["TEST ACCOUNT", "N/A", "xxxx", "asdfgh qwerty", "Unknown Insured 123", "test", "",
             None, "Acme Marine Ltd", "Zoë Fairweather", "Kōgen Logistics LLC", "Émile Vasquez-Lór"]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "party_id string, legal_name string")
    ok = {r["legal_name"]: r["_verdict"]["ok"] for r in J.legal_name_judge()(df).collect()}
    assert [ok[n] for n in names[:8]] == [False] * 8
    assert all(ok[n] for n in names[8:])


def test_failing_check_is_recorded_and_others_run(spark):
    df = spark.createDataFrame([("1", "Acme Ltd"), ("2", "test")], "party_id string, legal_name string")

    def unplanned(frame):
        raise RuntimeError("judge unavailable")

    def crashes(batch):
        raise ValueError("model ran out of memory")

    published = {}
    checks = [(J.LEGAL_NAME_CHECK, df, judge, name) for judge, name in (
        (unplanned, "unplanned"), (J.pandas_judge(crashes), "crashes"),
        (J.legal_name_judge(), "rules"))]
    metrics = J.semantic_metrics(spark, checks, "RUN", 200, lambda check, rows: published.update(
        {check.entity: [r["party_id"] for r in rows.collect()]}))
    got = {r["model"]: r for r in metrics.collect()}
    assert got["unplanned"]["error"] == "judge unavailable"
    assert "model ran out of memory" in got["crashes"]["error"]
    assert got["crashes"]["rows_evaluated"] is None
    assert (got["rules"]["rows_evaluated"], got["rules"]["rows_flagged"]) == (2, 1)
    assert published == {"party": ["2"]}


def test_batch_judge_runs_per_arrow_batch(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(
        ["Acme Ltd", "R2D2 Holdings", "Blue Harbour plc", "Unit 7", None])],
        "party_id string, legal_name string")

    def no_digits(batch):
        ok = [isinstance(n, str) and not any(ch.isdigit() for ch in n) for n in batch["legal_name"]]
        return ok, ["" if o else "digits in name" for o in ok]

    flagged, metrics = J.semantic_check(df, J.LEGAL_NAME_CHECK, J.pandas_judge(no_digits),
                                        "batch:no-digits", "RUN")
    assert sorted(r["party_id"] for r in flagged.collect()) == ["1", "3", "4"]
    m = metrics.collect()[0]
    assert (m["rows_evaluated"], m["rows_flagged"], m["model"]) == (5, 3, "batch:no-digits")
