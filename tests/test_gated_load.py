"""The control gate stands before the conformed tables, and a broken run can be repeated."""
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.controls import IngestionGateError
from ledgerflow.plans import ingestion as I
from ledgerflow.plans.pipeline import Pipeline
from ledgerflow.schemas import RAW_SCHEMAS

ENTITIES = ("producer", "reserve_factor")


def extracts(spark, folder, factors):
    """Three extracts of two producers, one of them without an id, and some reserve factors."""
    def write(entity, named):
        names = RAW_SCHEMAS[entity].fieldNames()
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in named],
                              RAW_SCHEMAS[entity]).write.parquet(f"{folder}/{entity}.parquet")
    write("producer", [{"producer_id": i, "commission_rate": 0.1, "source_system": "S", "extract_ts": t}
                       for i, t in (("A", "1"), ("A", "2"), (None, "1"))])
    write("reserve_factor", factors)
    return str(folder)


def test_every_row_is_accounted_for_after_a_crash(spark, tmp_path, monkeypatch):
    raw = extracts(spark, tmp_path / "raw", [{"factor_id": "F", "source_system": "S"}] * 2)
    root = str(tmp_path / "state")
    broken = Pipeline(spark, raw, root=root, landed=ENTITIES)
    publish = broken._publish_flagged

    def dies(entity):
        metrics = publish(entity)
        if entity == "reserve_factor":
            raise RuntimeError("lost the driver")
        return metrics
    monkeypatch.setattr(broken, "_publish_flagged", dies)
    with pytest.raises(RuntimeError):
        broken.organized()
    again = Pipeline(spark, raw, root=root, landed=ENTITIES)
    assert sorted(tuple(r) for r in I.load_account(again).collect()) == [
        ("producer", 3, 3, 1, 1, 1, "SUCCESS"), ("reserve_factor", 2, 2, 1, 0, 1, "SUCCESS")]
    assert I.audit_log(again).count() == 2
    assert again.dq_log().filter(F.col("entity") == "reserve_factor").count() == 1


def test_a_failed_gate_stops_conforming_and_keeps_its_log(spark, tmp_path):
    raw = extracts(spark, tmp_path / "raw", [])
    root = str(tmp_path / "state")
    for _ in range(2):
        p = Pipeline(spark, raw, root=root, landed=ENTITIES)
        with pytest.raises(IngestionGateError) as stopped:
            p.organized()
        assert stopped.value.entities == ["reserve_factor"]
        assert not p.store.exists("organized/producer")
        assert I.audit_log(p).count() == 2
        assert {r["control_name"] for r in I.exception_log(p).collect()} == {"EMPTY_INGESTION"}
