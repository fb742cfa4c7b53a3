"""Entry points: one function of ``(spark, raw_dir)`` per published dataset.

``raw_dir`` is a folder of raw extracts, one ``<entity>.parquet`` per entity. Functions
that need pipeline state share one ``Pipeline`` per Spark application and folder, so the
stages each of them depends on run once and later calls read the published tables. With
``spark.ledgerflow.stateDir`` set to a shared folder, later applications go on with that state:
complete stages are read, and the stream resumes after the batches it has applied.
"""

from __future__ import annotations

import hashlib
import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.sampling import sample_rows as hash_sample
from ledgerflow.operators import controls as A
from ledgerflow.operators import forecasts as P
from ledgerflow.operators import history as H
from ledgerflow.operators import late as L
from ledgerflow.operators import ledger as G
from ledgerflow.operators import reports as R
from ledgerflow.operators import semantic as J
from ledgerflow.operators.conform import conform_lookup
from ledgerflow.operators.conform import conform
from ledgerflow.operators.masking import masked_kyc_profile as mask_kyc
from ledgerflow.operators.masking import masked_party_dimension
from ledgerflow.operators.matching import party_matching as match_parties
from ledgerflow.operators.premium import earned_premium as premium_by_month
from ledgerflow.operators.quality import latest_quality_run as latest_run
from ledgerflow.operators.reconciliation import source_to_ledger
from ledgerflow.operators.scorecard import producer_scorecard as score_producers
from ledgerflow.plans import ingestion as I
from ledgerflow.plans.pipeline import Pipeline, month_before, month_of
from ledgerflow.schemas import (
    BASE_ENTITIES,
    DQ_SEMANTIC_RESULT,
    ENTITY_KEYS,
    LANDED_ENTITIES,
    LOOKUP_ENTITIES,
    MONEY,
    PERIOD_CONTROL,
)
from ledgerflow.sources.raw import read_entity, stamp_lineage as stamp, with_source_file
from ledgerflow.sources.tables import union_all

_PIPELINES: dict[tuple, Pipeline] = {}
_REGISTRY_LOCK = threading.Lock()
STATE_DIR = "spark.ledgerflow.stateDir"


def _state_folder(spark: SparkSession, raw_dir: str, landed: tuple[str, ...]) -> str | None:
    """The lasting state folder of these extracts, or None where the session names none."""
    state_dir = spark.conf.get(STATE_DIR, None)
    if not state_dir:
        return None
    source = "\n".join((raw_dir.rstrip("/"), *landed))
    return f"{state_dir.rstrip('/')}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def pipeline_for(spark: SparkSession, raw_dir: str,
                 landed: tuple[str, ...] = LANDED_ENTITIES) -> Pipeline:
    """The shared pipeline run for this Spark application, raw folder and choice of entities."""
    root = _state_folder(spark, raw_dir, landed)
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), landed, root)
    with _REGISTRY_LOCK:
        if key not in _PIPELINES:
            _PIPELINES[key] = Pipeline(spark, raw_dir, root=root, landed=landed)
        return _PIPELINES[key]


# -- conforming ---------------------------------------------------------------------------

def _conformed(entity: str):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        return conform(entity, read_entity(spark, raw_dir, entity))
    run.__name__ = f"conformed_{entity}"
    run.__doc__ = f"Conformed {entity}: newest row per key, typed and cleaned."
    return run


conform_party = _conformed("party")
conform_producer = _conformed("producer")
conform_quote = _conformed("quote")
conform_policy = _conformed("policy")
conform_policy_fee = _conformed("policy_fee")
conform_billing = _conformed("billing_transaction")
conform_claim = _conformed("claim")
conform_fnol = _conformed("fnol")
conform_reinsurance = _conformed("reinsurance_contract")
conform_headcount = _conformed("headcount")
conform_plan = _conformed("plan_forecast")


# -- quality ------------------------------------------------------------------------------

METRIC_COLUMNS = ("entity", "rule_id", "rule_type", "column_name", "severity", "rows_evaluated",
                  "rows_failed", "fail_rate", "passed")


def organized_conform_and_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rule metrics of the organized-zone run: one row per entity and rule."""
    p = pipeline_for(spark, raw_dir)
    p.organized()
    return p.dq_log().filter(F.col("dq_run_id") == "DQ1").select(*METRIC_COLUMNS)


def quality_flags_claim(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = pipeline_for(spark, raw_dir)
    return p.flagged("claim").select("claim_id", "policy_id", "_dq_failed_rules", "_dq_status")


def quarantine_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = pipeline_for(spark, raw_dir)
    return union_all([
        p.quarantine(e).select(F.lit(e).alias("entity"),
                               F.col(ENTITY_KEYS[e]).alias("record_key"), "_dq_failed_rules")
        for e in BASE_ENTITIES
    ])


def rejection_cascade(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Children rejected by a reference rule: parent quarantined versus missing."""
    p = pipeline_for(spark, raw_dir)
    out = []
    for rule, child, col, parent, key in (("CR003", "claim", "policy_id", "policy", "policy_id"),
                                          ("DQ_fnol_claim_ref", "fnol", "claim_id", "claim", "claim_id")):
        failing = p.flagged(child).filter(
            F.array_contains(F.split("_dq_failed_rules", ","), F.lit(rule))).groupBy(col).count()
        parents = p.flagged(parent).select(F.col(key).alias("_pk")).distinct() \
            .withColumn("_known", F.lit(True))
        joined = failing.join(parents, failing[col] == parents["_pk"], "left")
        def rows(condition):
            return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
        out.append(joined.agg(
            rows(F.lit(True)).alias("failed"),
            rows(F.col("_known").isNotNull()).alias("parent_quarantined"),
            rows(F.col("_known").isNull()).alias("parent_missing"),
        ).select(F.lit(rule).alias("rule_id"), F.lit(child).alias("entity"), "failed",
                 "parent_quarantined", "parent_missing"))
    return union_all(out)


def latest_quality_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rule results of the newest of two quality runs (DQ1, then DQ2)."""
    p = pipeline_for(spark, raw_dir)
    p._stage("quality:DQ2", lambda: p.quality_run("DQ2"))
    return latest_run(p.dq_log())


def sample_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = pipeline_for(spark, raw_dir)
    p.organized()
    return hash_sample(p.clean("claim"), "claim_id", 200, "42").select("claim_id", "sample_rank")


def conform_reserve_factor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The newest extract of every actuarial reserve factor."""
    return conform_lookup(spark.read.parquet(f"{raw_dir}/reserve_factor.parquet"), "factor_id")


def conform_conformance_rule(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The newest extract of every rule in the business's catalogue."""
    return conform_lookup(spark.read.parquet(f"{raw_dir}/conformance_rule.parquet"), "rule_id")


def _plausibility_checks(p: Pipeline, n: int | None = None) -> list[tuple]:
    """(check, rows, judge, judge's name) for each plausibility check.

    With ``n``, notices are sampled before they look up their claims."""
    notices, claims = p.clean("fnol"), p.clean("claim")
    if n is not None:
        notices = hash_sample(notices, J.DESCRIPTION_CHECK.key, n).drop("sample_rank")
        claims = claims.join(notices.select("claim_id"), "claim_id", "left_semi")
    return [
        (J.LEGAL_NAME_CHECK, p.clean("party"), J.legal_name_judge(), "rules:name-patterns"),
        (J.CAUSE_LINE_CHECK, p.clean("claim"), J.cause_line_judge(p.spark),
         "rules:cause-line-pairs"),
        (J.DESCRIPTION_CHECK, J.notices_with_cause(notices, claims),
         J.description_cause_judge(), "rules:text-contains-cause"),
    ]


def semantic_quality_checks(spark: SparkSession, raw_dir: str, n: int = 200) -> DataFrame:
    """Advisory plausibility checks on ``n`` sampled names, causes and notice texts each."""
    p = pipeline_for(spark, raw_dir)

    def build():
        p.organized()
        # Flags are replaced on every run, even by none, so no earlier ones linger.
        metrics = J.semantic_metrics(
            spark, _plausibility_checks(p, n), "DQAI1", n,
            lambda check, rows: p.store.write(f"organized_semantic/{check.entity}_flagged", rows))
        p.store.append_log("logs/dq_semantic_result", metrics, DQ_SEMANTIC_RESULT)
    p._stage(f"semantic:{n}", build)
    return p.table("logs/dq_semantic_result")


# -- ingestion controls -------------------------------------------------------------------

def land_extracts_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    return I.landing_counts(pipeline_for(spark, raw_dir))


def raw_ingestion_with_controls(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = pipeline_for(spark, raw_dir)
    I.ingest(p, "R1")
    return I.audit_log(p).filter(F.col("abc_run_id") == "R1").select(
        "abc_run_id", "entity", "source_row_count", "target_row_count", "row_variance",
        "control_column", "source_control_total", "target_control_total",
        "control_total_variance", "rows_balanced", "control_total_balanced", "status", "message")


def gated_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every base and lookup table loaded through the control gate, with an account of its rows."""
    return I.load_account(pipeline_for(spark, raw_dir, BASE_ENTITIES + LOOKUP_ENTITIES))


def control_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return union_all([
        A.control_profile(with_source_file(read_entity(spark, raw_dir, e)), e,
                          A.CONTROL_MEASURES.get(e))
        .withColumn("control_total", F.col("control_total").cast("double"))
        for e in LANDED_ENTITIES
    ])


def control_exceptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = pipeline_for(spark, raw_dir)
    I.lossy_stand_in(p, "R2")
    return I.exception_log(p).filter(F.col("abc_run_id") == "R2").select(
        "entity", "control_name", "severity", "expected", "actual")


def control_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Entities the gate stops in the stand-in lossy load; the job itself raises
    ``IngestionGateError`` naming them after the logs are written."""
    p = pipeline_for(spark, raw_dir)
    balanced = I.lossy_stand_in(p, "R2")
    try:
        A.control_gate(balanced)
    except A.IngestionGateError:
        pass
    return A.failed_entities(balanced)


def audit_trail(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = pipeline_for(spark, raw_dir)
    I.ingest(p, "R1")
    I.lossy_stand_in(p, "R2")
    return A.audit_trail(I.audit_log(p), I.exception_log(p))


def batch_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return I.batch_balance(pipeline_for(spark, raw_dir))


def stamp_lineage(spark: SparkSession, raw_dir: str) -> DataFrame:
    stamped = stamp(read_entity(spark, raw_dir, "claim"), "B1", "R1")
    return stamped.select("claim_id", "policy_id", "incurred_amount", "paid_amount",
                          "reserve_amount", "extract_ts", "_ingested_at", "_bronze_batch",
                          "_source_file", "_abc_run_id")


# -- master data and spokes ---------------------------------------------------------------

def _hub_table(name: str):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        p = pipeline_for(spark, raw_dir)
        p.hub()
        return p.table(f"hub/{name}")
    run.__name__ = name
    return run


hub_master_data = _hub_table("dim_party")
kyc_profile = _hub_table("kyc_profile")
dim_producer = _hub_table("dim_producer")


def party_matching(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Parties held under several ids, each with the first id of its group of matches."""
    return match_parties(hub_master_data(spark, raw_dir), kyc_profile(spark, raw_dir))


def governance_masking(spark: SparkSession, raw_dir: str, groups: tuple[str, ...] = ()) -> DataFrame:
    return masked_party_dimension(hub_master_data(spark, raw_dir), groups)


def masked_kyc_profile(spark: SparkSession, raw_dir: str, groups: tuple[str, ...] = ()) -> DataFrame:
    return mask_kyc(kyc_profile(spark, raw_dir), groups)


def _spoke_table(name: str, columns: tuple[str, ...] | None = None):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        p = pipeline_for(spark, raw_dir)
        p.spokes()
        df = p.table(f"spoke/{name}")
        return df.select(*columns) if columns else df
    run.__name__ = name
    return run


fact_quote = _spoke_table("fact_quote")
underwriting_spoke = _spoke_table("risk_appetite", (
    "line_of_business", "region", "quotes", "bound", "avg_risk_score", "avg_price_adequacy",
    "bound_premium", "hit_ratio"))
fact_policy = _spoke_table("fact_policy")
fact_policy_fee = _spoke_table("fact_policy_fee")
collected_premium = _spoke_table("collected_premium")
policy_spoke = _spoke_table("premium_summary")
fact_claim = _spoke_table("fact_claim")
FRAUD_TRIAGE_COLUMNS = (
    "claim_id", "policy_id", "insured_name", "line_of_business", "region", "incurred_amount",
    "paid_amount", "reserve_amount", "fraud_score", "fraud_flag", "litigation_flag",
    "report_lag_days", "cause_of_loss", "kyc_risk_rating", "triage_priority")
fraud_triage = _spoke_table("fraud_triage", FRAUD_TRIAGE_COLUMNS)
claims_spoke = _spoke_table("fraud_triage", (
    "claim_id", "policy_id", "line_of_business", "region", "claim_status", "incurred_amount",
    "fraud_score", "fraud_flag", "litigation_flag", "report_lag_days", "triage_priority"))


# -- ledger -------------------------------------------------------------------------------

def _ledger(spark: SparkSession, raw_dir: str) -> Pipeline:
    p = pipeline_for(spark, raw_dir)
    p.ledger()
    return p


def gl_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ledger(spark, raw_dir).base_gl().select(*G.GL_COLUMNS)


def ledger_posting(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ledger(spark, raw_dir).table("ledger/trial_balance")


trial_balance = ledger_posting


def currency_trial_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The booked trial balance of the base ledger, one balance per currency."""
    return G.currency_trial_balance(_ledger(spark, raw_dir).base_gl())


def trial_balance_by_origin(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = pipeline_for(spark, raw_dir)
    p.late()
    return p.current_tbo()


def reinsurance_ceded(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _ledger(spark, raw_dir).table("ledger/reinsurance_ceded")


def _first_booking(p: Pipeline) -> date:
    return p.booking_dates()[0]


def register_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The calendar registered from empty: every ledger month and the first booking month."""
    p = _ledger(spark, raw_dir)
    booking = spark.createDataFrame([(month_of(_first_booking(p)),)], "posting_period string")
    months = p.base_gl().select("posting_period").unionByName(booking)
    return G.register_periods(spark.createDataFrame([], PERIOD_CONTROL), months)


def close_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = _ledger(spark, raw_dir)
    booking = _first_booking(p)
    return G.close_periods(register_periods(spark, raw_dir), month_before(booking),
                           month_of(booking), p.actor, p.run_at)


def period_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.period_status(close_periods(spark, raw_dir))


def ledger_schema_backfill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """An old-layout ledger (no entry type, origin month or late flag) brought up to date."""
    old = _ledger(spark, raw_dir).base_gl().drop("entry_type", "origin_period", "_late_arrival")
    return G.backfill_ledger(old).select("source_line_id", "account_code", "amount",
                                         "posting_period", "entry_type", "origin_period",
                                         "_late_arrival")


def source_to_ledger_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per ledger account, where every amount of the extracts went in the base load."""
    p = _ledger(spark, raw_dir)
    tables = ("policy", "policy_fee", "claim")
    return source_to_ledger({t: p.raw(t) for t in tables}, {t: p.flagged(t) for t in tables},
                            p.base_gl())


def earned_premium(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Written, earned and unearned premium by line of business, region and month."""
    p = pipeline_for(spark, raw_dir)
    p.organized()
    return premium_by_month(p.clean("policy"))


# -- late batches -------------------------------------------------------------------------

LOG_COLUMNS = ("batch_id", "booking_date", "claim_id", "late_type", "account_code", "gl_category",
               "origin_period", "posting_period", "entry_type", "previously_booked",
               "now_required", "adjustment")


def _late(spark: SparkSession, raw_dir: str) -> Pipeline:
    p = pipeline_for(spark, raw_dir)
    p.late()
    return p


def late_claim_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).late_log().select(*LOG_COLUMNS)


def continuous_late_claim_ingestion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The late-arrival log after applying the landed late facts as a stream.

    The stream keeps its own late-batch state on top of the shared base ledger, so it can
    be compared with the batch job: both must book the same journals.
    """
    from ledgerflow.streaming.late_claims import run_late_claim_stream

    p = _ledger(spark, raw_dir).fork("late-stream")
    I.land(p)
    run_late_claim_stream(p, p.store.path("landing/late_claim"))
    return p.late_log().select(*LOG_COLUMNS)


def _per_batch(p: Pipeline, table: str) -> DataFrame:
    return union_all([p.store.read(f"{c['attempt']}/{table}").withColumn("batch_id", F.lit(c["batch_id"]))
                      for c in p.commits()])


def classify_late_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _per_batch(_late(spark, raw_dir), "classified").select("batch_id", "claim_id", "late_type")


def screen_late_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = _late(spark, raw_dir)
    columns = ("batch_id", "claim_id", "policy_id", "incurred_amount", "_dq_failed_rules")
    rejected = _per_batch(p, "screened").filter(F.col("_dq_status") == "FAIL").select(*columns)
    undated = p.undated().withColumns({"batch_id": F.lit(None).cast("string"),
                                       "incurred_amount": F.col("incurred_amount").cast(MONEY)})
    return rejected.unionByName(undated.select(*columns))


def merge_late_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).current_claims().select(
        "claim_id", "policy_id", "loss_date", "report_date", "claim_status", "incurred_amount",
        "paid_amount", "reserve_amount", "report_lag_days", "_late_arrival", "_booking_date")


def refresh_fact_claim(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).current_fact_claim().select(
        "claim_id", "line_of_business", "region", "claim_status", "incurred_amount",
        "paid_amount", "reserve_amount", "report_lag_days", "channel", "is_open",
        "accident_year", "severity_band")


def refresh_fraud_triage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).current_triage().select(
        "claim_id", "incurred_amount", "fraud_score", "fraud_flag", "litigation_flag",
        "report_lag_days", "triage_priority")


def required_postings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).batch_table(1, "required").select(
        "claim_id", "account_code", "origin_period", "required", "required_date")


def booked_positions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).batch_table(1, "booked")


def delta_journals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).batch_table(1, "routed").select(
        "claim_id", "account_code", "origin_period", "previously_booked", "now_required",
        "adjustment")


def route_journals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).batch_table(1, "routed").select(
        "claim_id", "account_code", "origin_period", "entry_type", "posting_period",
        "posting_date", "adjustment")


def post_journals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).batch_table(1, "journals").select(
        "gl_id", "source_ref", "account_code", "gl_category", "entry_type", "origin_period",
        "posting_period", "posting_date", "amount", "line_of_business", "region")


def closed_period_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).batch_table(1, "closed_check")


def refresh_trial_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _late(spark, raw_dir).batch_table(1, "trial_balance")


def _around_batch(p: Pipeline, batch: int, balance: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A balance before and after a late batch (1 is the first), and the batch's journals."""
    before = (p.table(f"ledger/{balance}") if batch == 1 else p.batch_table(batch - 1, balance))
    return before, p.batch_table(batch, balance), p.batch_table(batch, "journals")


def booked_impact(spark: SparkSession, raw_dir: str, batch: int = 1) -> DataFrame:
    """Per posting month that a late batch touched: losses and ratios before and after it."""
    return L.booked_impact(*_around_batch(_late(spark, raw_dir), batch, "trial_balance"))


def restatement_impact(spark: SparkSession, raw_dir: str, k: int = 12,
                       batch: int = 1) -> DataFrame:
    """The k origin months whose restated losses a late batch moved most."""
    return L.restatement_impact(
        *_around_batch(_late(spark, raw_dir), batch, "trial_balance_by_origin"), k)


def late_impact_by_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Losses and ratios before and after every late batch, for each month that it touched."""
    p = _late(spark, raw_dir)
    return L.impact_by_batch(p.table("ledger/trial_balance"),
                             p.table("ledger/trial_balance_by_origin"), p.journals())


def journal_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return L.journal_summary(_late(spark, raw_dir).batch_table(1, "routed"))


def late_batch_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return L.late_batch_summary(_late(spark, raw_dir).late_log())


def claim_ledger_positions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ledger position of every claim after all late batches, beside what the claim requires."""
    p = _late(spark, raw_dir)
    return L.ledger_positions(L.required_postings(p.current_claims()), p.claim_positions())


def compact_late_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Folds all late batches into one stored version, and tells what readers then find in it."""
    p = _late(spark, raw_dir)
    p.fold_batches()
    tables = {"claim": (p.current_claims(), "incurred_amount"),
              "fact_claim": (p.current_fact_claim(), "incurred_amount"),
              "fraud_triage": (p.current_triage(), "incurred_amount"),
              "gl_detail": (p.current_gl(), "amount")}
    total = "decimal(38,2)"
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(
        F.sum(F.col(amount).cast(total)), F.lit(0)).cast(total).alias("total_amount"))
        .select(F.lit(name).alias("table_name"), "row_count", "total_amount")
        for name, (df, amount) in tables.items()])


def ledger_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line count and loss plus reserve total of the ledger after each load."""
    return L.ledger_as_of(_late(spark, raw_dir).current_gl())


def ledger_history(spark: SparkSession, raw_dir: str, k: int = 5) -> DataFrame:
    return L.ledger_history(_late(spark, raw_dir).current_gl(), k)


def claim_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of every claim that was delivered, in base extracts and late batches."""
    return H.claim_history(*[read_entity(spark, raw_dir, e) for e in ("claim", "late_claim")])


def ledger_source_trace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The extract row behind every ledger line, late journals included."""
    p = _late(spark, raw_dir)
    base = p.base_gl()
    traced = [H.trace_lines(base.filter(F.col("account_code").isin(*accounts)),
                            H.posted_sources(entity, p.gated(entity), p.clean_flagged(entity),
                                             p.repeated_keys(entity)), entity)
              for entity, accounts in H.POSTED_AMOUNTS.items()]
    applied = union_all([
        H.posted_sources("claim", p.store.read(f"{c['attempt']}/raw").join(
            p.store.read(f"{c['attempt']}/superseded"), ["claim_id", "extract_ts"], "left_anti"),
            p.store.read(f"{c['attempt']}/screened").filter(F.col("_dq_status") == "PASS"))
        .withColumn("batch_id", F.lit(c["batch_id"])) for c in p.commits()]) if p.commits() else None
    if applied is not None:
        traced.append(H.trace_lines(p.journals(), applied, "late_claim"))
    return union_all(traced)


# -- reports ------------------------------------------------------------------------------

def actuarial_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = _late(spark, raw_dir)
    return R.actuarial_report(p.current_fact_claim(), p.table("spoke/fact_policy"))


def reported_claims_triangle(spark: SparkSession, raw_dir: str,
                             valuation_year: int = 2025) -> DataFrame:
    """The actuarial triangle of reported claims after all late batches."""
    return P.reported_claims_triangle(_late(spark, raw_dir).current_fact_claim(), valuation_year)


def ultimate_loss_projection(spark: SparkSession, raw_dir: str,
                             valuation_year: int = 2025) -> DataFrame:
    """Ultimate losses and the reserve for unreported claims, by line and accident year."""
    return P.ultimate_loss_projection(actuarial_report(spark, raw_dir),
                                      conform_reserve_factor(spark, raw_dir), valuation_year)


def plan_vs_actual(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The financial plan against the booked ledger, by line, month and metric."""
    return P.plan_vs_actual(conform_plan(spark, raw_dir), _late(spark, raw_dir).current_tb())


def risk_fraud_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.risk_fraud_report(_late(spark, raw_dir).current_triage())


def producer_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Producers by business bound, commission billed and agreed, and losses after late batches."""
    p = _late(spark, raw_dir)
    return score_producers(dim_producer(spark, raw_dir), p.clean("quote"), p.table("spoke/fact_policy"),
                           p.table("spoke/fact_policy_fee"), p.current_claims())


def policy_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = pipeline_for(spark, raw_dir)
    p.spokes()
    return R.policy_report(p.table("spoke/fact_policy"))


def claims_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.claims_report(_late(spark, raw_dir).current_fact_claim())


def finance_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.finance_report(_late(spark, raw_dir).current_tb())


def finance_report_by_origin(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.finance_report_by_origin(_late(spark, raw_dir).current_tbo())


def late_arrival_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.late_arrival_summary(_late(spark, raw_dir).late_log())


def booked_vs_restated(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.booked_vs_restated(finance_report(spark, raw_dir), finance_report_by_origin(spark, raw_dir))


def top_restatements(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.top_restatements(finance_report(spark, raw_dir), finance_report_by_origin(spark, raw_dir))


def ranked_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The review listings in one frame, sorted by listing and rank key: segments by
    combined ratio, lines and years by loss ratio, P1 triage claims, and journals."""
    p = _late(spark, raw_dir)
    fin = finance_report(spark, raw_dir)
    act = actuarial_report(spark, raw_dir)
    triage = p.current_triage()
    log = p.late_log()
    parts = [
        fin.select(F.lit(1).alias("listing_order"), F.lit("segments_by_combined_ratio").alias("listing"),
                   F.concat_ws(" / ", "line_of_business", "region").alias("subject"),
                   F.col("posting_period").alias("period"), F.col("combined_ratio").alias("ratio"),
                   F.col("premium_revenue").cast("decimal(38,2)").alias("amount")),
        act.select(F.lit(2).alias("listing_order"), F.lit("lines_by_loss_ratio").alias("listing"),
                   F.col("line_of_business").alias("subject"),
                   F.col("accident_year").cast("string").alias("period"),
                   F.col("loss_ratio").alias("ratio"),
                   F.col("incurred_losses").cast("decimal(38,2)").alias("amount")),
        triage.filter(F.col("triage_priority") == "P1").select(
            F.lit(3).alias("listing_order"), F.lit("p1_claims").alias("listing"),
            F.col("claim_id").alias("subject"), F.lit(None).cast("string").alias("period"),
            F.col("fraud_score").alias("ratio"),
            F.col("incurred_amount").cast("decimal(38,2)").alias("amount")),
        log.select(F.lit(4).alias("listing_order"), F.lit("journals").alias("listing"),
                   F.concat_ws(" / ", "batch_id", "claim_id", "account_code").alias("subject"),
                   F.col("origin_period").alias("period"), F.lit(None).cast("double").alias("ratio"),
                   F.col("adjustment").cast("decimal(38,2)").alias("amount")),
    ]
    ratio_desc = F.when(F.col("listing_order") <= 3, -F.col("ratio"))
    return union_all(parts).orderBy("listing_order", F.asc_nulls_last(ratio_desc), "subject",
                                    "period")


def finance_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.finance_kpis(finance_report(spark, raw_dir))


def ratio_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.ratio_trend(finance_report(spark, raw_dir), finance_report_by_origin(spark, raw_dir),
                         _late(spark, raw_dir).current_tb())


def results_by_line(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.results_by_line(finance_report(spark, raw_dir))


def balance_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.balance_trend(_late(spark, raw_dir).current_tb())


def account_balances(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.account_balances(_late(spark, raw_dir).current_tb())


def late_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    p = _late(spark, raw_dir)
    return R.late_kpis(p.late_log(), p.current_calendar())


def adjustments_by_origin(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.adjustments_by_origin(_late(spark, raw_dir).late_log())


def adjustments_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.adjustments_by_type(_late(spark, raw_dir).late_log())


def period_listing(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.period_listing(_late(spark, raw_dir).current_calendar())


def ceded_listing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dashboard listing of ceded reinsurance by line and treaty type."""
    return R.ceded_listing(reinsurance_ceded(spark, raw_dir))


def late_journal_listing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dashboard listing of what each late batch changed and where it was booked."""
    return R.late_journal_listing(late_arrival_summary(spark, raw_dir))


def semantic_flagged_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every record that a plausibility check flags, with the check, its issue and the record key.

    Unlike the sampled run that only logs metrics, this judges all rows."""
    p = pipeline_for(spark, raw_dir)
    p.organized()
    parts = []
    for check, rows, judge, name in _plausibility_checks(p):
        flagged, _ = J.semantic_check(rows, check, judge, name, "ALL_ROWS", n=None)
        parts.append(flagged.select(
            F.col("_dq_ai_run_id").alias("dq_run_id"), F.lit(check.entity).alias("entity"),
            F.col("_dq_ai_check").alias("check_name"), F.col(check.key).alias("record_key"),
            F.concat_ws(" | ", *[F.col(c).cast("string") for c in check.text_columns
                                 if c in flagged.columns]).alias("text"),
            F.col("_dq_ai_issue").alias("issue")))
    return union_all(parts)
