"""What was known when, and where a ledger amount comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.conform import claim_columns, dedup_latest
from ledgerflow.schemas import ENTITY_KEYS
from ledgerflow.sources.tables import latest_by_few

#: The raw amount behind each account of the ledger, by table.
POSTED_AMOUNTS = {
    "policy": {"4000": "gross_written_premium"},
    "policy_fee": {"6100": "amount", "6200": "amount"},
    "claim": {"5000": "paid_amount", "5100": "reserve_amount"},
}

CLAIM_VERSION_COLUMNS = (
    "claim_id", "valid_from", "valid_to", "is_conflicting", "policy_id", "party_id",
    "line_of_business", "region", "loss_date", "report_date", "claim_status", "cause_of_loss",
    "incurred_amount", "paid_amount", "reserve_amount", "currency", "fraud_score", "fraud_flag",
    "litigation_flag", "source_system")


def claim_history(*extracts: DataFrame) -> DataFrame:
    """Every delivered version of every claim, with the time span in which it held.

    ``extracts`` are raw claim tables. Exact copies count once. A version holds until the claim's
    next extract; different rows of one extract share its span and are marked as conflicting.
    Both windows use the same shuffle and sort.
    """
    rows = extracts[0]
    for more in extracts[1:]:
        rows = rows.unionByName(more)
    rows = claim_columns(rows.filter(F.col("claim_id").isNotNull()).distinct())
    claim = Window.partitionBy("claim_id").orderBy("extract_ts")
    extract = Window.partitionBy("claim_id", "extract_ts")
    following = F.lead("extract_ts").over(claim)
    return (rows.withColumn("_next", F.when(~following.eqNullSafe(F.col("extract_ts")), following))
            .withColumns({"valid_to": F.max("_next").over(extract),
                          "is_conflicting": F.count(F.lit(1)).over(extract) > 1})
            .withColumnRenamed("extract_ts", "valid_from").select(*CLAIM_VERSION_COLUMNS))


def posted_sources(entity: str, landed: DataFrame, flagged: DataFrame,
                   repeated: DataFrame | None = None) -> DataFrame:
    """The newest landed row of every key: where and when it was extracted, its raw amount for each
    account, and the rules it fails. ``flagged`` has one checked row per key. Of a stored table whose
    ``repeated`` keys are known, only their rows are moved whole to find the newest."""
    key = ENTITY_KEYS[entity]
    amounts = F.create_map(*[x for account, column in POSTED_AMOUNTS[entity].items()
                             for x in (F.lit(account), F.col(column))])
    keyed = landed.filter(F.col(key).isNotNull())
    newest = (dedup_latest(keyed, key) if repeated is None
              else latest_by_few(keyed, key, ["extract_ts"], repeated=repeated))
    return (newest.select(F.col(key).alias("source_key"), "source_system", "extract_ts",
                          amounts.alias("_amounts"))
            .join(flagged.select(F.col(key).alias("source_key"),
                                 F.col("_dq_failed_rules").alias("failed_rules")), "source_key"))


def trace_lines(lines: DataFrame, sources: DataFrame, entity: str) -> DataFrame:
    """Ledger lines beside the landed row behind each. A line without one keeps NULLs, so that a
    gap in the evidence shows."""
    traced = lines.select(
        F.lit(entity).alias("source_entity"), F.col("source_line_id").alias("source_key"),
        "account_code", F.col("_batch_id").alias("batch_id"), "origin_period", "posting_period",
        "gl_id", "amount")
    keys = ["source_key", "batch_id"] if "batch_id" in sources.columns else ["source_key"]
    return traced.join(sources, keys, "left").select(
        *traced.columns, "source_system", "extract_ts",
        F.col("_amounts")[F.col("account_code")].alias("source_amount"), "failed_rules"
    ).select("source_entity", "source_key", "account_code", "batch_id", "origin_period",
             "posting_period", "gl_id", "amount", "source_system", "extract_ts", "source_amount",
             "failed_rules")
