"""Landing and raw ingestion under audit, balance and control.

The order is: land per source system, stage the raw tables with lineage, balance source
against target, log audit rows and exceptions, gate, and only then publish. A failed
entity therefore never reaches readers, and the logs explain why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import controls as A
from ledgerflow.plans.pipeline import Pipeline, _now
from ledgerflow.schemas import CONTROL_EXCEPTION, ENTITY_KEYS, INGESTION_AUDIT
from ledgerflow.sources.raw import read_landed, stamp_lineage, with_source_file, write_by_source
from ledgerflow.sources.tables import union_all


def land(p: Pipeline) -> None:
    """Writes every raw entity as one Parquet folder per source system."""
    def build():
        p._parallel(lambda e=e: write_by_source(p.raw(e), p.store.new_path(f"landing/{e}"))
                    for e in p.landed)
    p._stage("landing", build)


def landed(p: Pipeline, entity: str) -> DataFrame:
    land(p)
    return with_source_file(read_landed(p.spark, p.store.path(f"landing/{entity}"), entity))


def landing_counts(p: Pipeline) -> DataFrame:
    """Rows per entity and source-system folder, read back from the landing zone."""
    land(p)
    return union_all([
        read_landed(p.spark, p.store.path(f"landing/{e}"), e)
        .groupBy("source_system").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(e).alias("entity"), "source_system", "row_count")
        for e in p.landed
    ])


def _log(p: Pipeline, balanced: DataFrame, run_id: str, started) -> None:
    ended = _now()
    paths = {e: p.store.path(f"landing/{e}") for e in p.landed}
    p.store.append_log("logs/ingestion_audit",
                       A.ingestion_audit(balanced, run_id, "raw", started, ended, paths),
                       INGESTION_AUDIT)
    p.store.append_log("logs/control_exception",
                       A.control_exceptions(balanced, run_id, "raw", ended), CONTROL_EXCEPTION)


def ingest(p: Pipeline, run_id: str = "R1") -> None:
    """Stages each landed entity with lineage, balances it, logs, gates, then publishes.

    What is logged is complete before the gate decides, and stays if the gate stops the load.
    """
    def stage_and_log():
        started = _now()
        sources = {e: landed(p, e) for e in p.landed}
        p._parallel(lambda e=e: p.store.write(
            f"raw/{run_id}/staged/{e}",
            stamp_lineage(sources[e], f"{started:%Y%m%d%H%M%S}", run_id)) for e in p.landed)
        targets = {e: p.store.read(f"raw/{run_id}/staged/{e}") for e in p.landed}
        p.store.write(f"raw/{run_id}/balance", A.balance(A.profile_pairs(sources, targets)))
        _log(p, p.store.read(f"raw/{run_id}/balance"), run_id, started)

    def gate():
        p._stage(f"balance:{run_id}", stage_and_log)
        A.control_gate(p.store.read(f"raw/{run_id}/balance"))
    p._stage(f"ingest:{run_id}", gate)


def load_account(p: Pipeline) -> DataFrame:
    """What became of every landed row, per entity: an older extract or a copy, quarantined, or
    clean. Raises ``IngestionGateError`` if the gate stops the load."""
    p.organized()
    parts = []
    for entity in p.entities:
        copies = p.gated(entity).groupBy(ENTITY_KEYS[entity]).count().agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("raw_rows"),
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("superseded_rows"))
        checked = p.flagged(entity).agg(
            F.count_if(F.col("_dq_status") == "FAIL").alias("quarantined_rows"),
            F.count_if(F.col("_dq_status") == "PASS").alias("clean_rows"))
        parts.append(copies.crossJoin(checked).withColumn("entity", F.lit(entity)))
    balance = p.store.read("raw/R1/balance")
    return union_all(parts).join(balance, "entity").select(
        "entity", F.col("source_row_count").alias("source_rows"), "raw_rows", "superseded_rows",
        "quarantined_rows", "clean_rows", F.col("status").alias("gate_status"))


def lossy_stand_in(p: Pipeline, run_id: str = "R2") -> DataFrame:
    """Balances each raw entity against its distinct rows, a stand-in for a load that lost
    repeated rows, logs audit and exceptions, and returns the balance per entity.

    The gate is evaluated by the caller, after the logs exist.
    """
    def build():
        started = _now()
        sources = {e: with_source_file(p.raw(e)) for e in p.landed}
        targets = {e: p.raw(e).distinct() for e in p.landed}
        p.store.write(f"raw/{run_id}/balance", A.balance(A.profile_pairs(sources, targets)))
        _log(p, p.store.read(f"raw/{run_id}/balance"), run_id, started)
    p._stage(f"lossy:{run_id}", build)
    return p.store.read(f"raw/{run_id}/balance")


def audit_log(p: Pipeline) -> DataFrame:
    return p.store.read("logs/ingestion_audit", INGESTION_AUDIT)


def exception_log(p: Pipeline) -> DataFrame:
    return p.store.read_or_empty("logs/control_exception", CONTROL_EXCEPTION)


def batch_balance(p: Pipeline) -> DataFrame:
    """Each committed late batch's balance of source against landed rows, as taken when the
    batch was applied, whether it came from the raw extracts or from a stream."""
    p.late()
    return union_all([
        p.store.read(f"{c['attempt']}/balance").withColumn("batch_id", F.lit(c["batch_id"]))
        for c in p.commits()]).select(
        "batch_id", "source_row_count", "target_row_count", "source_control_total",
        "target_control_total", "status")
