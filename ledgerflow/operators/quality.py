"""Rule-based data quality: declarative expectations, row flags, quarantine and metrics.

A predicate that evaluates to NULL counts as a failure, except for reference rules where a
NULL value passes. Only HIGH failures reject a row; MEDIUM failures are reported in the
row's rule list and the metrics but keep the row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ratio_half_up
from ledgerflow.functions.joins import skew_safe_lookup
from ledgerflow.schemas import ENTITY_KEYS
from ledgerflow.sources.store import staged

HIGH = "HIGH"
MEDIUM = "MEDIUM"

FLAG_COLUMNS = ("_dq_failed_rules", "_dq_status")

#: How many keys that no clean parent has are broadcast at most.
ABSENT_KEYS = 1 << 20


@dataclass(frozen=True)
class Rule:
    """What must hold in one column, what that means to the business, and how much it matters.

    ``holds`` turns the column into a condition. A rule with a ``parent`` (table, key) asks
    instead that the value exists among the clean parent's keys.
    """

    rule_id: str
    rule_type: str
    column: str
    description: str
    holds: Callable[[Column], Column] = Column.isNotNull
    severity: str = HIGH
    parent: tuple[str, str] | None = None

    def fails(self, found_parent: Column | None = None) -> Column:
        """True unless the row satisfies the rule."""
        value = F.col(self.column)
        holds = self.holds(value) if self.parent is None else (
            value.isNull() | found_parent.isNotNull())
        return ~F.coalesce(holds, F.lit(False))


def key_rule(column: str, description: str) -> Rule:
    """The record can be identified, or traced, by this column."""
    return Rule(f"NN_{column}", "NOT_NULL", column, description)


def number(check: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """``check`` on the column's numeric value; text that is no number fails."""
    return lambda value: check(value.try_cast("double"))


EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
not_negative = number(lambda v: v >= 0)
share = number(lambda v: v.between(0, 1))

# The rules per entity, parents before children. Ids are those of the business's own catalogue
# (CR001 to CR005) or descriptive ones (DQ_ and the entity).
SUITE: dict[str, list[Rule]] = {
    "party": [
        key_rule("party_id", "an insured or reinsurer has an id"),
        Rule("CR002", "NOT_NULL", "tax_id", "customers are known to the tax office"),
        Rule("DQ_party_kyc_status", "IN_SET", "kyc_status", "the customer check has a known state",
             lambda v: v.isin("CLEARED", "PENDING", "REVIEW"), MEDIUM),
        Rule("CR004", "REGEX", "email", "the party can be reached by e-mail",
             lambda v: v.rlike(EMAIL_PATTERN), MEDIUM),
    ],
    "producer": [
        key_rule("producer_id", "a broker or agent has an id"),
        Rule("DQ_producer_commission", "RANGE", "commission_rate",
             "commission is a share of premium", share),
    ],
    "quote": [
        key_rule("quote_id", "a quote has an id"),
        key_rule("party_id", "a quote names whom it was made for"),
        Rule("CR005", "RANGE", "risk_score", "the underwriter's score is on its scale",
             number(lambda v: v.between(1, 100)), MEDIUM),
        Rule("DQ_quote_premium", "RANGE", "premium_quoted", "no premium is paid out to a customer",
             not_negative),
    ],
    "policy": [
        key_rule("policy_id", "a policy has an id"),
        key_rule("party_id", "a policy names its insured"),
        Rule("CR001", "RANGE", "gross_written_premium", "cover is sold for at least a cent",
             number(lambda v: v >= 0.01)),
        Rule("DQ_policy_status", "IN_SET", "policy_status", "the policy's state is a known one",
             lambda v: v.isin("INFORCE", "EXPIRED", "RENEWED", "CANCELLED"), MEDIUM),
    ],
    "policy_fee": [
        key_rule("fee_id", "a fee has an id"),
        Rule("DQ_fee_amount", "RANGE", "amount", "fees are charged, not paid out", not_negative,
             MEDIUM),
    ],
    "billing_transaction": [
        key_rule("txn_id", "a payment has an id"),
        key_rule("policy_id", "a payment belongs to a policy"),
    ],
    "claim": [
        key_rule("claim_id", "a claim has an id"),
        Rule("CR003", "REFERENTIAL", "policy_id", "the claim's policy was accepted",
             parent=("policy", "policy_id")),
        Rule("DQ_claim_incurred", "RANGE", "incurred_amount", "a loss costs something or nothing",
             not_negative),
        Rule("DQ_claim_paid", "RANGE", "paid_amount", "payments go to the claimant", not_negative,
             MEDIUM),
        Rule("DQ_claim_reserve", "RANGE", "reserve_amount", "money set aside is not negative",
             not_negative, MEDIUM),
    ],
    "fnol": [
        key_rule("fnol_id", "a loss notice has an id"),
        Rule("DQ_fnol_claim_ref", "REFERENTIAL", "claim_id", "the notice's claim was accepted",
             parent=("claim", "claim_id")),
    ],
    "reinsurance_contract": [
        key_rule("treaty_id", "a treaty has an id"),
        Rule("DQ_reins_ceded_share", "RANGE", "ceded_share", "at most the whole risk is ceded",
             share),
    ],
    "headcount": [
        key_rule("employee_id", "an employee has an id"),
        Rule("DQ_headcount_fte", "RANGE", "fte", "nobody works more than full time", share, MEDIUM),
    ],
    "plan_forecast": [
        key_rule("plan_id", "a plan line has an id"),
    ],
}


def rules_of(entity: str) -> list[Rule]:
    """The entity's rules; of a lookup table, only the key is checked."""
    return SUITE.get(entity) or [key_rule(ENTITY_KEYS[entity], "an entry has an id")]


def flag_rows(df: DataFrame, rules: list[Rule],
              parents: dict[str, DataFrame] | None = None,
              raw: DataFrame | None = None, max_absent: int = ABSENT_KEYS) -> DataFrame:
    """Adds ``_dq_failed_rules`` (ids of every failed rule, comma-joined in rule order,
    empty if none) and ``_dq_status`` (FAIL when a HIGH rule fails, else PASS).

    Reference rules left-join the distinct keys of the clean parent. Parents are
    fact-sized, so the join shuffles (or is broadcast when adaptive execution measures the
    parent as small), and child keys repeated in a large share of rows are salted. They are
    counted in ``raw``, the rows before conforming, where given. Then the keys that no clean
    parent has are also listed from ``raw`` first: up to ``max_absent`` of them are broadcast, and
    the rows stay where they are.
    """
    parents = parents or {}
    out = df
    markers: dict[str, Column] = {}
    for i, rule in enumerate(rules):
        if rule.parent is None:
            continue
        table, key = rule.parent
        marker = f"_ref_ok_{i}"
        keys = (parents[table].select(F.col(key).alias(rule.column))
                .filter(F.col(rule.column).isNotNull()).distinct()
                .withColumn(marker, F.lit(True)))
        if raw is not None:
            absent = staged(raw.select(rule.column).filter(F.col(rule.column).isNotNull()).distinct()
                            .join(keys, rule.column, "left_anti"), "absent")
            if absent.count() <= max_absent:
                out = out.join(F.broadcast(absent.withColumn(marker, F.lit(True))), rule.column, "left")
                markers[rule.rule_id] = F.when(F.col(marker).isNull(), F.lit(True))
                continue
        out = skew_safe_lookup(out, keys, rule.column, counted=raw)
        markers[rule.rule_id] = F.col(marker)
    failures = [(rule, rule.fails(markers.get(rule.rule_id))) for rule in rules]
    failed_ids = F.concat_ws(",", *[F.when(fail, F.lit(rule.rule_id)) for rule, fail in failures])
    high_fail = F.lit(False)
    for rule, fail in failures:
        if rule.severity == HIGH:
            high_fail = high_fail | fail
    return out.select(
        *df.columns,
        failed_ids.alias("_dq_failed_rules"),
        F.when(high_fail, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("_dq_status"),
    )


def split_quarantine(flagged: DataFrame, enabled: bool = True) -> tuple[DataFrame, DataFrame]:
    """(clean rows without the flag columns, quarantined rows with their flags).

    When quarantine is disabled every row stays clean and the quarantine is empty.
    """
    base = [c for c in flagged.columns if c not in FLAG_COLUMNS]
    if not enabled:
        return flagged.select(*base), flagged.filter(F.lit(False))
    clean = flagged.filter(F.col("_dq_status") == "PASS").select(*base)
    quarantine = flagged.filter(F.col("_dq_status") == "FAIL")
    return clean, quarantine


def rule_metrics(flagged: DataFrame, entity: str, rules: list[Rule]) -> DataFrame:
    """One row per rule: rows evaluated, rows failed, fail rate (6 dp) and passed.

    All rules are counted in a single aggregate pass over the flagged rows.
    """
    failed_list = F.split(F.col("_dq_failed_rules"), ",")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.array_contains(failed_list, F.lit(r.rule_id))).alias(f"_f{i}")
          for i, r in enumerate(rules)],
    )
    per_rule = F.array(*[
        F.struct(
            F.lit(r.rule_id).alias("rule_id"), F.lit(r.rule_type).alias("rule_type"),
            F.lit(r.column).alias("column_name"), F.lit(r.severity).alias("severity"),
            F.lit(r.description).alias("description"), F.lit(i).alias("rule_order"),
            F.col(f"_f{i}").alias("rows_failed"),
        )
        for i, r in enumerate(rules)
    ])
    exploded = counts.select(F.col("_n").alias("rows_evaluated"), F.inline(per_rule))
    return exploded.select(
        F.lit(entity).alias("entity"), "rule_id", "rule_type", "column_name", "severity",
        F.col("rows_evaluated").cast("bigint").alias("rows_evaluated"),
        F.col("rows_failed").cast("bigint").alias("rows_failed"),
        F.coalesce(ratio_half_up("rows_failed", "rows_evaluated", 6, scale=0), F.lit(0.0))
        .alias("fail_rate"),
        (F.col("rows_failed") == 0).alias("passed"),
        "description", "rule_order",
    )


def rule_counts(rules: list[Rule]) -> list[Column]:
    """Aggregate expressions counting rows and each rule's failures, for ``observe``."""
    failed_list = F.split(F.col("_dq_failed_rules"), ",")
    return [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.array_contains(failed_list, F.lit(r.rule_id))).alias(f"_f{i}")
        for i, r in enumerate(rules)]


def metrics_from_counts(spark, entity: str, rules: list[Rule], counts: dict) -> DataFrame:
    """Rule metrics from counts observed while the flagged rows were written.

    ``counts`` holds one number per rule, so building the frame on the driver is bounded.
    """
    n = int(counts.get("_n", 0) or 0)
    rows = []
    for i, r in enumerate(rules):
        failed = int(counts.get(f"_f{i}", 0) or 0)
        rows.append((entity, r.rule_id, r.rule_type, r.column, r.severity, n, failed,
                     r.description, i))
    df = spark.createDataFrame(rows, "entity string, rule_id string, rule_type string, "
                                     "column_name string, severity string, rows_evaluated bigint, "
                                     "rows_failed bigint, description string, rule_order int")
    return df.select(
        "entity", "rule_id", "rule_type", "column_name", "severity", "rows_evaluated",
        "rows_failed",
        F.coalesce(ratio_half_up("rows_failed", "rows_evaluated", 6, scale=0), F.lit(0.0))
        .alias("fail_rate"),
        (F.col("rows_failed") == 0).alias("passed"), "description", "rule_order")


def latest_quality_run(log: DataFrame) -> DataFrame:
    """Rule results of the greatest run id, failing rules first, then severity and entity."""
    latest = log.agg(F.max("dq_run_id").alias("_latest"))
    return (log.join(latest, log["dq_run_id"] == latest["_latest"], "left_semi")
            .select("dq_run_id", "entity", "rule_id", "severity", "rows_evaluated",
                    "rows_failed", "fail_rate", "passed")
            .orderBy(F.col("passed").asc(), "severity", "entity", "rule_id"))


def quality_suite(conformed: dict[str, DataFrame]) -> tuple[dict, dict, DataFrame]:
    """The rule suite over conformed entities, parents first, so that rejections cascade:
    a claim on a quarantined policy fails its reference rule, and so on to notices.

    Returns clean tables, quarantines and one metrics frame for all entities. Clean
    parents stay lazy here; a job that publishes them (see the pipeline) cuts lineage.
    """
    parent_of = {"claim": "policy", "fnol": "claim"}
    clean: dict[str, DataFrame] = {}
    quarantine: dict[str, DataFrame] = {}
    metrics = []
    for entity in SUITE:
        if entity not in conformed:
            continue
        parents = {parent_of[entity]: clean[parent_of[entity]]} if entity in parent_of else {}
        flagged = flag_rows(conformed[entity], SUITE[entity], parents)
        clean[entity], quarantine[entity] = split_quarantine(flagged)
        metrics.append(rule_metrics(flagged, entity, SUITE[entity]))
    out = metrics[0]
    for m in metrics[1:]:
        out = out.unionByName(m)
    return clean, quarantine, out
