"""Declared layouts: raw extract schemas, entity keys, control measures and log schemas.

Raw extracts are read with these schemas instead of inferring them, so a source that
drifts fails loudly at the scan rather than somewhere downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()
D = DoubleType()
L = LongType()
B = BooleanType()
MONEY = DecimalType(18, 2)
BALANCE = DecimalType(28, 2)
TOTAL = DecimalType(38, 2)


def struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_LINEAGE = (("source_system", S), ("extract_ts", S))

_CLAIM_FIELDS = (
    ("claim_id", S), ("policy_id", S), ("party_id", S), ("line_of_business", S), ("region", S),
    ("loss_date", S), ("report_date", S), ("claim_status", S), ("cause_of_loss", S),
    ("incurred_amount", D), ("paid_amount", D), ("reserve_amount", D), ("currency", S),
    ("fraud_score", D), ("fraud_flag", B), ("litigation_flag", B),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "party": struct(
        ("party_id", S), ("party_type", S), ("party_kind", S), ("legal_name", S), ("tax_id", S),
        ("email", S), ("phone", S), ("date_of_birth", S), ("address_line", S), ("city", S),
        ("country", S), ("postal_code", S), ("kyc_status", S), ("kyc_risk_rating", S),
        ("sanctions_checked", B), ("pep_flag", B), ("region", S), *_LINEAGE),
    "producer": struct(
        ("producer_id", S), ("producer_name", S), ("producer_type", S), ("commission_rate", D),
        ("country", S), *_LINEAGE),
    "quote": struct(
        ("quote_id", S), ("party_id", S), ("producer_id", S), ("line_of_business", S), ("region", S),
        ("industry_sector", S), ("sum_insured", D), ("requested_limit", D), ("deductible", D),
        ("risk_score", L), ("tech_price", D), ("premium_quoted", D), ("quote_status", S),
        ("quote_date", S), ("underwriter", S), ("currency", S), *_LINEAGE),
    "policy": struct(
        ("policy_id", S), ("quote_id", S), ("party_id", S), ("producer_id", S),
        ("line_of_business", S), ("region", S), ("inception_date", S), ("expiry_date", S),
        ("sum_insured", D), ("policy_limit", D), ("deductible", D), ("gross_written_premium", D),
        ("net_premium", D), ("currency", S), ("policy_status", S), *_LINEAGE),
    "policy_fee": struct(
        ("fee_id", S), ("policy_id", S), ("fee_type", S), ("amount", D), ("currency", S),
        ("billed_date", S), ("paid_flag", B), *_LINEAGE),
    "billing_transaction": struct(
        ("txn_id", S), ("policy_id", S), ("txn_type", S), ("amount", D), ("currency", S),
        ("txn_date", S), ("status", S), *_LINEAGE),
    "claim": struct(*_CLAIM_FIELDS, *_LINEAGE),
    "fnol": struct(
        ("fnol_id", S), ("claim_id", S), ("policy_id", S), ("notified_date", S), ("channel", S),
        ("description", S), ("catastrophe_flag", B), *_LINEAGE),
    "reinsurance_contract": struct(
        ("treaty_id", S), ("reinsurer_party_id", S), ("treaty_type", S), ("line_of_business", S),
        ("ceded_share", D), ("attachment_point", D), ("treaty_limit", D), ("ceded_premium", D),
        ("inception_date", S), *_LINEAGE),
    "headcount": struct(
        ("employee_id", S), ("department", S), ("region", S), ("fte", D), ("annual_cost", D),
        ("cost_center", S), *_LINEAGE),
    "plan_forecast": struct(
        ("plan_id", S), ("cost_center", S), ("line_of_business", S), ("period", S), ("metric", S),
        ("planned_amount", D), *_LINEAGE),
    "late_claim": struct(*_CLAIM_FIELDS, *_LINEAGE),
    "reserve_factor": struct(
        ("factor_id", S), ("line_of_business", S), ("accident_year", L), ("development_period", L),
        ("ldf", D), ("ultimate_loss_ratio", D), *_LINEAGE),
    "conformance_rule": struct(
        ("rule_id", S), ("dataset", S), ("column_name", S), ("rule_type", S), ("severity", S),
        ("description", S), *_LINEAGE),
}

# Entities of a base load, parents before children so reference rules see cleaned parents.
BASE_ENTITIES = (
    "party", "producer", "quote", "policy", "policy_fee", "billing_transaction",
    "claim", "fnol", "reinsurance_contract", "headcount", "plan_forecast",
)
# Everything that is landed and balanced, late claim facts included.
LANDED_ENTITIES = BASE_ENTITIES + ("late_claim",)
# Small catalogues that are only deduplicated.
LOOKUP_ENTITIES = ("reserve_factor", "conformance_rule")

ENTITY_KEYS: dict[str, str] = {
    "party": "party_id",
    "producer": "producer_id",
    "quote": "quote_id",
    "policy": "policy_id",
    "policy_fee": "fee_id",
    "billing_transaction": "txn_id",
    "claim": "claim_id",
    "fnol": "fnol_id",
    "reinsurance_contract": "treaty_id",
    "headcount": "employee_id",
    "plan_forecast": "plan_id",
    "late_claim": "claim_id",
    "reserve_factor": "factor_id",
    "conformance_rule": "rule_id",
}

# The column whose total balances an ingestion; entities without one balance on row count only.
CONTROL_MEASURES: dict[str, str | None] = {
    "party": None,
    "producer": "commission_rate",
    "quote": "premium_quoted",
    "policy": "gross_written_premium",
    "policy_fee": "amount",
    "billing_transaction": "amount",
    "claim": "incurred_amount",
    "fnol": None,
    "reinsurance_contract": "ceded_premium",
    "headcount": "annual_cost",
    "plan_forecast": "planned_amount",
    "late_claim": "incurred_amount",
}

LINEAGE_COLUMNS = ("_ingested_at", "_bronze_batch", "_source_file", "_abc_run_id")

INGESTION_AUDIT = struct(
    ("abc_run_id", S), ("layer", S), ("entity", S), ("source_systems", S), ("landing_paths", S),
    ("file_count", L), ("source_row_count", L), ("target_row_count", L), ("row_variance", L),
    ("control_column", S), ("source_control_total", D), ("target_control_total", D),
    ("control_total_variance", D), ("rows_balanced", B), ("control_total_balanced", B),
    ("status", S), ("message", S), ("started_at", TimestampType()), ("ended_at", TimestampType()),
    ("duration_sec", D),
)

CONTROL_EXCEPTION = struct(
    ("abc_run_id", S), ("layer", S), ("entity", S), ("control_name", S), ("severity", S),
    ("expected", S), ("actual", S), ("message", S), ("detected_at", TimestampType()),
)

DQ_RESULT = struct(
    ("dq_run_id", S), ("layer", S), ("entity", S), ("rule_id", S), ("rule_type", S),
    ("column_name", S), ("severity", S), ("rows_evaluated", L), ("rows_failed", L),
    ("fail_rate", D), ("passed", B), ("description", S), ("checked_at", TimestampType()),
)

DQ_SEMANTIC_RESULT = struct(
    ("dq_run_id", S), ("layer", S), ("entity", S), ("check_name", S), ("check_type", S),
    ("model", S), ("text_columns", S), ("rows_evaluated", L), ("rows_flagged", L),
    ("flag_rate", D), ("severity", S), ("sample_rows", L), ("description", S),
    ("checked_at", TimestampType()), ("error", S),
)

GL_DETAIL = struct(
    ("source_line_id", S), ("account_code", S), ("source_ref", S), ("ref_type", S),
    ("line_of_business", S), ("region", S), ("currency", S), ("account_name", S),
    ("gl_category", S), ("amount", MONEY), ("posting_date", DateType()), ("entry_type", S),
    ("origin_period", S), ("gl_id", S), ("_posted_at", TimestampType()), ("_late_arrival", B),
    ("_booking_date", DateType()), ("_batch_id", S), ("_batch_seq", L), ("posting_period", S),
)

PERIOD_CONTROL = struct(
    ("posting_period", S), ("status", S), ("closed_at", TimestampType()), ("closed_by", S),
)

LATE_ARRIVAL_LOG = struct(
    ("batch_id", S), ("booking_date", DateType()), ("claim_id", S), ("late_type", S),
    ("account_code", S), ("gl_category", S), ("line_of_business", S), ("region", S),
    ("origin_period", S), ("posting_period", S), ("entry_type", S), ("previously_booked", MONEY),
    ("now_required", MONEY), ("adjustment", MONEY), ("report_lag_days", IntegerType()),
    ("logged_at", TimestampType()),
)
