"""Audit, balance and control of ingestion: profiles, balance checks, exceptions and the gate.

Control totals are summed as decimals, so a total does not depend on how rows were split
across partitions; a double sum would, and would then fail a zero-tolerance check at scale.
Profiles of all entities are unioned into one frame and evaluated with column
expressions; only the gate's (bounded) list of failed entity names reaches the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.schemas import CONTROL_EXCEPTION, CONTROL_MEASURES, INGESTION_AUDIT
from ledgerflow.sources.tables import align_to_schema

TOTAL_SCALE = 10
EXACT = DecimalType(38, TOTAL_SCALE)


def control_profile(df: DataFrame, entity: str, measure: str | None,
                    file_col: str | None = "_source_file") -> DataFrame:
    """Row count, distinct file count and exact SUM(measure) of one entity as one row."""
    total = (F.sum(F.col(measure).cast(DecimalType(28, TOTAL_SCALE))).cast(EXACT)
             if measure else F.lit(None).cast(EXACT))
    files = (F.count_distinct(F.col(file_col)) if file_col and file_col in df.columns
             else F.lit(None).cast("bigint"))
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        files.alias("file_count"),
        total.alias("control_total"),
    ).select(F.lit(entity).alias("entity"), "row_count", "file_count",
             F.lit(measure).cast("string").alias("control_column"), "control_total")


def profile_pairs(source: dict[str, DataFrame], target: dict[str, DataFrame],
                  file_col: str | None = "_source_file") -> DataFrame:
    """Source and target profile side by side, one row per entity."""
    rows = []
    for entity, src in source.items():
        measure = CONTROL_MEASURES.get(entity)
        s = control_profile(src, entity, measure, file_col).select(
            "entity", "control_column", F.col("row_count").alias("source_row_count"),
            F.col("file_count"), F.col("control_total").alias("source_control_total"))
        t = control_profile(target[entity], entity, measure, None).select(
            "entity", F.col("row_count").alias("target_row_count"),
            F.col("control_total").alias("target_control_total"))
        rows.append(s.join(t, "entity"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def row_count_balance(source_rows, target_rows):
    """Row variance (source minus target, a missing target counting 0) and whether it is 0."""
    variance = source_rows - F.coalesce(target_rows, F.lit(0))
    return variance, variance == 0


def control_total_balance(source_total, target_total, tolerance: float = 0.0):
    """Control-total variance to 2 dp and whether abs(variance) <= tolerance x abs(source),
    using 1 for a zero source. A NULL target counts 0; a NULL source gives NULLs."""
    tgt = F.coalesce(target_total, F.lit(0).cast(EXACT))
    variance = F.when(source_total.isNotNull(), F.round(source_total - tgt, 2))
    base = F.when(source_total == 0, F.lit(1).cast(EXACT)).otherwise(F.abs(source_total))
    return variance, F.when(variance.isNotNull(),
                            F.abs(variance) <= F.lit(tolerance).cast(EXACT) * base)


def balance(pairs: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Row-count and control-total balance with a status and message per entity.

    FAILED when the target is empty or the counts differ, else WARN when the totals differ
    by more than ``tolerance`` x abs(source) (1 for a zero source), else SUCCESS. A NULL
    target total counts as 0; an entity without a measure has NULL totals and balance.
    """
    src_n = F.col("source_row_count")
    tgt_n = F.coalesce(F.col("target_row_count"), F.lit(0))
    src_t = F.when(F.col("control_column").isNotNull(), F.col("source_control_total"))
    tgt_t = F.coalesce(F.col("target_control_total"), F.lit(0).cast(EXACT))
    _, rows_ok = row_count_balance(src_n, F.col("target_row_count"))
    variance, totals_ok = control_total_balance(src_t, F.col("target_control_total"), tolerance)
    empty = tgt_n == 0
    status = (F.when(empty | ~rows_ok, F.lit("FAILED"))
              .when(F.coalesce(~totals_ok, F.lit(False)), F.lit("WARN"))
              .otherwise(F.lit("SUCCESS")))
    breaches = F.concat_ws("; ",
                           F.when(empty, F.lit("target is empty")),
                           F.when(~rows_ok, F.format_string(
                               "row count variance %d (source %d, target %d)",
                               src_n - tgt_n, src_n, tgt_n)),
                           F.when(F.coalesce(~totals_ok, F.lit(False)), F.format_string(
                               "control total variance %s on %s", variance.cast("string"),
                               F.col("control_column"))))
    return pairs.select(
        "entity", "control_column", "file_count", src_n.alias("source_row_count"),
        tgt_n.alias("target_row_count"), (src_n - tgt_n).alias("row_variance"),
        src_t.cast("double").alias("source_control_total"),
        F.when(F.col("control_column").isNotNull(), tgt_t).cast("double").alias("target_control_total"),
        variance.cast("double").alias("control_total_variance"),
        rows_ok.alias("rows_balanced"), totals_ok.alias("control_total_balanced"),
        status.alias("status"),
        F.when(breaches == "", F.lit("balanced")).otherwise(breaches).alias("message"),
    )


def ingestion_audit(balanced: DataFrame, run_id: str, layer: str, started_at: datetime,
                    ended_at: datetime, paths: dict[str, str] | None = None) -> DataFrame:
    """The audit log rows (fixed schema) for a balanced set of entities."""
    paths = paths or {}
    path_col = F.create_map(*[x for k, v in paths.items() for x in (F.lit(k), F.lit(v))]) \
        if paths else None
    out = balanced.select(
        F.lit(run_id).alias("abc_run_id"), F.lit(layer).alias("layer"), "*",
        (path_col[F.col("entity")] if path_col is not None else F.lit(None).cast("string"))
        .alias("landing_paths"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(ended_at).cast("timestamp").alias("ended_at"),
        F.lit((ended_at - started_at).total_seconds()).alias("duration_sec"),
    )
    return align_to_schema(out, INGESTION_AUDIT)


def control_exceptions(balanced: DataFrame, run_id: str = "", layer: str = "raw",
                       detected_at: datetime | None = None) -> DataFrame:
    """0 to 3 exception rows per entity: EMPTY_INGESTION and ROW_COUNT_BALANCE (HIGH),
    CONTROL_TOTAL_BALANCE (MEDIUM), with the expected and actual values as text."""
    def exc(name: str, severity: str, cond, expected, actual, message: str):
        return F.struct(F.lit(name).alias("control_name"), F.lit(severity).alias("severity"),
                        expected.cast("string").alias("expected"),
                        actual.cast("string").alias("actual"),
                        F.lit(message).alias("message"), cond.alias("_hit"))

    items = F.array(
        exc("EMPTY_INGESTION", "HIGH", F.col("target_row_count") == 0,
            F.col("source_row_count"), F.col("target_row_count"), "target has no rows"),
        exc("ROW_COUNT_BALANCE", "HIGH", ~F.col("rows_balanced"),
            F.col("source_row_count"), F.col("target_row_count"), "row counts differ"),
        exc("CONTROL_TOTAL_BALANCE", "MEDIUM",
            F.coalesce(~F.col("control_total_balanced"), F.lit(False)),
            F.format_number(F.col("source_control_total"), 2),
            F.format_number(F.col("target_control_total"), 2), "control totals differ"),
    )
    out = balanced.select(
        F.lit(run_id).alias("abc_run_id"), F.lit(layer).alias("layer"), "entity",
        F.inline(F.filter(items, lambda e: e["_hit"])),
    ).drop("_hit").withColumn(
        "detected_at",
        F.lit(detected_at).cast("timestamp") if detected_at else F.current_timestamp())
    return align_to_schema(out, CONTROL_EXCEPTION)


class IngestionGateError(RuntimeError):
    """Raised once, naming every entity whose ingestion FAILED."""

    def __init__(self, entities: list[str]):
        self.entities = entities
        super().__init__(f"ingestion failed for: {', '.join(entities)}")


def failed_entities(balanced: DataFrame) -> DataFrame:
    return balanced.filter(F.col("status") == "FAILED").select(
        "entity", "source_row_count", "target_row_count")


def control_gate(balanced: DataFrame) -> None:
    """Raises ``IngestionGateError`` naming all FAILED entities; WARN passes.

    Only entity names come back to the driver, one per entity at most.
    """
    names = sorted(r[0] for r in failed_entities(balanced).select("entity").collect())
    if names:
        raise IngestionGateError(names)


def audit_trail(audit: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Per run: entities audited, failed and warned entities and exceptions, newest first."""
    per_run = audit.groupBy("abc_run_id").agg(
        F.count_distinct("entity").alias("entities"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "WARN").alias("warned"),
    )
    exc = exceptions.groupBy("abc_run_id").agg(F.count(F.lit(1)).alias("exceptions"))
    return (per_run.join(exc, "abc_run_id", "left")
            .select("abc_run_id", "entities", "failed", "warned",
                    F.coalesce("exceptions", F.lit(0)).cast("bigint").alias("exceptions"))
            .orderBy(F.col("abc_run_id").desc()))
