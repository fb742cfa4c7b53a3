"""Conforming raw extracts: typed dates and money, cleaned codes, one row per business key.

Each ``conform_<entity>`` keeps the newest extract of every key (greatest ``extract_ts``;
rows tied on key and ``extract_ts`` are identical copies) and returns the columns in a
fixed order. Bad dates and amounts that do not fit become NULL so the quality rules can
see them, instead of failing the whole job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.columns import clean_code, iso_date, money
from ledgerflow.schemas import ENTITY_KEYS, LOOKUP_ENTITIES
from ledgerflow.sources.tables import latest_by, latest_by_few


def dedup_latest(df: DataFrame, key: str, keep_null_keys: bool = False) -> DataFrame:
    """Newest row per key by ``extract_ts``.

    With ``keep_null_keys`` rows without a key are not collapsed: exact copies count once
    and every distinct keyless row is kept (late batches, where each such row is rejected
    on its own). Otherwise all keyless rows form one group, like any other key value.
    """
    if not keep_null_keys:
        return latest_by(df, [key], ["extract_ts"])
    keyed = latest_by(df.filter(F.col(key).isNotNull()), [key], ["extract_ts"])
    return keyed.unionByName(df.filter(F.col(key).isNull()).distinct())


def _party(df: DataFrame) -> DataFrame:
    status = clean_code("kyc_status")
    return df.select(
        "party_id", "party_type", "party_kind", F.trim("legal_name").alias("legal_name"),
        "tax_id", "email", "phone", iso_date("date_of_birth").alias("date_of_birth"),
        "address_line", "city", "country", "postal_code", status.alias("kyc_status"),
        clean_code("kyc_risk_rating").alias("kyc_risk_rating"), "sanctions_checked", "pep_flag",
        "region", "source_system", "extract_ts",
        (F.col("tax_id").isNotNull() & (status != F.lit("REVIEW"))).alias("_dq_kyc_ok"),
    )


def _producer(df: DataFrame) -> DataFrame:
    return df.select(
        "producer_id", "producer_name", "producer_type",
        F.col("commission_rate").try_cast(DecimalType(6, 3)).alias("commission_rate"),
        "country", "source_system", "extract_ts",
    )


def _quote(df: DataFrame) -> DataFrame:
    return df.select(
        "quote_id", "party_id", "producer_id", "line_of_business", "region", "industry_sector",
        money("sum_insured").alias("sum_insured"), "requested_limit", "deductible", "risk_score",
        "tech_price", money("premium_quoted").alias("premium_quoted"),
        F.upper("quote_status").alias("quote_status"), iso_date("quote_date").alias("quote_date"),
        "underwriter", "currency", "source_system", "extract_ts",
        F.col("risk_score").between(1, 100).alias("_dq_ok"),
    )


def _policy(df: DataFrame) -> DataFrame:
    gwp = money("gross_written_premium")
    return df.select(
        "policy_id", "quote_id", "party_id", "producer_id", "line_of_business", "region",
        iso_date("inception_date").alias("inception_date"),
        iso_date("expiry_date").alias("expiry_date"), "sum_insured", "policy_limit", "deductible",
        gwp.alias("gross_written_premium"), money("net_premium").alias("net_premium"),
        "currency", F.upper("policy_status").alias("policy_status"), "source_system",
        "extract_ts", (gwp > 0).alias("_dq_ok"),
    )


def _policy_fee(df: DataFrame) -> DataFrame:
    return df.select(
        "fee_id", "policy_id", "fee_type", money("amount").alias("amount"), "currency",
        iso_date("billed_date").alias("billed_date"), "paid_flag", "source_system", "extract_ts",
    )


def _billing(df: DataFrame) -> DataFrame:
    return df.select(
        "txn_id", "policy_id", "txn_type", money("amount").alias("amount"), "currency",
        iso_date("txn_date").alias("txn_date"), "status", "source_system", "extract_ts",
    )


def claim_columns(df: DataFrame) -> DataFrame:
    """Types and cleans claim rows (base extract or late batch) without deduplicating."""
    loss = iso_date("loss_date")
    report = iso_date("report_date")
    return df.select(
        "claim_id", "policy_id", "party_id", "line_of_business", "region",
        loss.alias("loss_date"), report.alias("report_date"),
        F.upper("claim_status").alias("claim_status"), "cause_of_loss",
        money("incurred_amount").alias("incurred_amount"),
        money("paid_amount").alias("paid_amount"),
        money("reserve_amount").alias("reserve_amount"), "currency", "fraud_score",
        "fraud_flag", "litigation_flag", F.datediff(report, loss).alias("report_lag_days"),
        "source_system", "extract_ts",
    )


def _fnol(df: DataFrame) -> DataFrame:
    return df.select(
        "fnol_id", "claim_id", "policy_id", iso_date("notified_date").alias("notified_date"),
        "channel", "description", "catastrophe_flag", "source_system", "extract_ts",
    )


def _reinsurance(df: DataFrame) -> DataFrame:
    return df.select(
        "treaty_id", "reinsurer_party_id", "treaty_type", "line_of_business", "ceded_share",
        "attachment_point", "treaty_limit", money("ceded_premium").alias("ceded_premium"),
        iso_date("inception_date").alias("inception_date"), "source_system", "extract_ts",
    )


def _headcount(df: DataFrame) -> DataFrame:
    return df.select(
        "employee_id", "department", "region", "fte", money("annual_cost").alias("annual_cost"),
        "cost_center", "source_system", "extract_ts",
    )


def _plan(df: DataFrame) -> DataFrame:
    return df.select(
        "plan_id", "cost_center", "line_of_business", "period", "metric",
        money("planned_amount").alias("planned_amount"), "source_system", "extract_ts",
    )


TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "party": _party,
    "producer": _producer,
    "quote": _quote,
    "policy": _policy,
    "policy_fee": _policy_fee,
    "billing_transaction": _billing,
    "claim": claim_columns,
    "fnol": _fnol,
    "reinsurance_contract": _reinsurance,
    "headcount": _headcount,
    "plan_forecast": _plan,
}


def conform(entity: str, raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Newest row per key, then the entity's typing and cleaning.

    Deduplicating first keeps the aggregation on raw columns; the transform is row-wise,
    so the order of the two does not change the result. Of a stored table whose ``repeated``
    keys are known (see ``tables.repeated_keys``), only their rows are moved.
    """
    key = ENTITY_KEYS[entity]
    newest = (dedup_latest(raw, key) if repeated is None
              else latest_by_few(raw, key, ["extract_ts"], repeated=repeated))
    return newest if entity in LOOKUP_ENTITIES else TRANSFORMS[entity](newest)


def conform_party(raw: DataFrame) -> DataFrame:
    return conform("party", raw)


def conform_producer(raw: DataFrame) -> DataFrame:
    return conform("producer", raw)


def conform_quote(raw: DataFrame) -> DataFrame:
    return conform("quote", raw)


def conform_policy(raw: DataFrame) -> DataFrame:
    return conform("policy", raw)


def conform_policy_fee(raw: DataFrame) -> DataFrame:
    return conform("policy_fee", raw)


def conform_billing(raw: DataFrame) -> DataFrame:
    return conform("billing_transaction", raw)


def conform_claim(raw: DataFrame) -> DataFrame:
    return conform("claim", raw)


def conform_fnol(raw: DataFrame) -> DataFrame:
    return conform("fnol", raw)


def conform_reinsurance(raw: DataFrame) -> DataFrame:
    return conform("reinsurance_contract", raw)


def conform_headcount(raw: DataFrame) -> DataFrame:
    return conform("headcount", raw)


def conform_plan(raw: DataFrame) -> DataFrame:
    return conform("plan_forecast", raw)


def conform_lookup(raw: DataFrame, key: str) -> DataFrame:
    """Lookup extracts (reserve factors, the rule catalogue) are deduplicated only."""
    return dedup_latest(raw, key)


def conform_entity(entity: str, raw: DataFrame, parents: dict[str, DataFrame] | None = None,
                   conformed_at=None, quarantine: bool = True):
    """Transform, dedup, stamp ``_conformed_at``, then check: (clean, quarantine, metrics).

    ``parents`` holds the clean parent tables that the entity's reference rules read.
    """
    from ledgerflow.operators.quality import SUITE, flag_rows, rule_metrics, split_quarantine

    stamp = F.lit(conformed_at).cast("timestamp") if conformed_at else F.current_timestamp()
    conformed = conform(entity, raw).withColumn("_conformed_at", stamp)
    flagged = flag_rows(conformed, SUITE[entity], parents)
    clean, rejected = split_quarantine(flagged, quarantine)
    return clean, rejected, rule_metrics(flagged, entity, SUITE[entity])
