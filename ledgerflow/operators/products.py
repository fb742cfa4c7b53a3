"""Master data and domain facts built from clean tables.

Facts keep the fact on the left of every join; dimensions are joined by key with left
joins so a missing or rejected parent leaves NULL attributes instead of dropping the fact.
Aggregates that feed a join are computed first so the join never fans out. Columns that a fact
does not hold are left out before its joins, whose salts would otherwise read them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import mean_half_up, ratio_half_up, row_ratio_half_up
from ledgerflow.functions.joins import bounded_broadcast, skew_safe_lookup

# Producers are a fixed list (about two thousand); far below this bound.
PRODUCER_BROADCAST_ROWS = 200_000


def dim_party(party: DataFrame) -> DataFrame:
    """Party master: conformed attributes, ``mastered_from`` and a high-risk flag.

    Parties with different ids are never merged (no fuzzy matching or survivorship).
    """
    return party.select(
        "party_id", "party_type", "party_kind", "legal_name", "tax_id", "email", "phone",
        "date_of_birth", "address_line", "city", "country", "postal_code", "region",
        "kyc_status", "kyc_risk_rating",
        (F.col("kyc_risk_rating") == "HIGH").alias("is_high_risk"),
        F.col("source_system").alias("mastered_from"),
    )


def kyc_profile(party: DataFrame) -> DataFrame:
    """Know-your-customer attributes with a three-valued review flag."""
    review = (
        (F.col("kyc_status") == "REVIEW") | F.col("pep_flag") | ~F.col("sanctions_checked")
    )
    return party.select(
        "party_id", "legal_name", "tax_id", "kyc_status", "kyc_risk_rating",
        "sanctions_checked", "pep_flag", "country", "region",
        review.alias("kyc_review_required"),
    )


def dim_producer(producer: DataFrame) -> DataFrame:
    return producer.select("producer_id", "producer_name", "producer_type", "commission_rate",
                           "country")


def fact_quote(quote: DataFrame, party: DataFrame) -> DataFrame:
    """Quotes with insured name, KYC rating, binding flag, rate on line and price adequacy."""
    insured = party.select("party_id", F.col("legal_name").alias("insured_name"),
                           "kyc_risk_rating")
    quote = quote.select("quote_id", "party_id", "line_of_business", "region", "risk_score", "premium_quoted",
                         "quote_status", "requested_limit", "tech_price")
    return skew_safe_lookup(quote, insured, "party_id", counted=quote).select(
        "quote_id", "party_id", "line_of_business", "region", "risk_score", "premium_quoted",
        "quote_status", "insured_name", "kyc_risk_rating",
        (F.col("quote_status") == "BOUND").alias("is_bound"),
        row_ratio_half_up("premium_quoted", "requested_limit", 6).alias("rate_on_line"),
        row_ratio_half_up("premium_quoted", "tech_price", 4).alias("price_adequacy"),
    )


def risk_appetite_summary(fact: DataFrame) -> DataFrame:
    """Quotes, binding and pricing by line of business and region."""
    bound = F.coalesce(F.col("is_bound"), F.lit(False))
    return fact.groupBy("line_of_business", "region").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(bound).alias("bound"),
        mean_half_up("risk_score", 1, scale=0).alias("avg_risk_score"),
        mean_half_up("price_adequacy", 3, scale=4).alias("avg_price_adequacy"),
        F.sum(F.when(bound, F.col("premium_quoted"))).alias("bound_premium"),
        ratio_half_up(F.count_if(bound), F.count(F.lit(1)), 3, scale=0).alias("hit_ratio"),
    )


def fact_policy(policy: DataFrame, party: DataFrame, producer: DataFrame) -> DataFrame:
    """Policies with insured, producer name and type, in-force flag (by status) and year."""
    insured = party.select("party_id", F.col("legal_name").alias("insured_name"))
    prod = producer.select("producer_id", "producer_name", "producer_type")
    policy = policy.select("policy_id", "party_id", "producer_id", "line_of_business", "region", "inception_date",
                           "gross_written_premium", "net_premium", "currency", "policy_status")
    with_insured = skew_safe_lookup(policy, insured, "party_id", counted=policy)
    prod = bounded_broadcast(prod, PRODUCER_BROADCAST_ROWS)
    return (with_insured.join(prod, "producer_id", "left").select(
        "policy_id", "party_id", "producer_id", "line_of_business", "region", "inception_date",
        "gross_written_premium", "net_premium", "currency", "policy_status", "insured_name",
        "producer_name", "producer_type",
        (F.col("policy_status") == "INFORCE").alias("is_inforce"),
        F.year("inception_date").alias("policy_year"),
    ))


def fact_policy_fee(fee: DataFrame, fact_pol: DataFrame) -> DataFrame:
    """Fees with their policy's line and region; orphan fees stay with NULLs.

    One policy can hold a large share of all fees, so the lookup salts hot policy ids.
    """
    pol = fact_pol.select("policy_id", "line_of_business", "region")
    fee = fee.select("fee_id", "policy_id", "fee_type", "amount", "currency", "billed_date", "paid_flag")
    return skew_safe_lookup(fee, pol, "policy_id", counted=fee).select(
        "fee_id", "policy_id", "fee_type", "amount", "currency", "billed_date", "paid_flag",
        "line_of_business", "region",
    )


def collected_premium(billing: DataFrame) -> DataFrame:
    """Settled premium and instalments per policy; refunds are ignored, not subtracted."""
    settled = billing.filter(
        (F.col("status") == "SETTLED") & F.col("txn_type").isin("PREMIUM", "INSTALLMENT"))
    return settled.groupBy("policy_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("collected_premium"))


def premium_summary(fact_pol: DataFrame, collected: DataFrame) -> DataFrame:
    """Policies, in-force count and premiums by line, region and policy year."""
    joined = fact_pol.join(collected, "policy_id", "left")
    return joined.groupBy("line_of_business", "region", "policy_year").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_if(F.coalesce("is_inforce", F.lit(False))).alias("inforce_policies"),
        F.sum("gross_written_premium").cast("decimal(28,2)").alias("gwp"),
        F.sum("net_premium").cast("decimal(28,2)").alias("net_premium"),
        F.sum(F.coalesce("collected_premium", F.lit(0).cast("decimal(28,2)")))
        .cast("decimal(28,2)").alias("collected_premium"),
    )


def first_notice(fnol: DataFrame) -> DataFrame:
    """The earliest notice per claim (NULL dates last, then smallest ``fnol_id``).

    A grouped ``min`` over a struct, so the reduction starts before the shuffle.
    """
    ordered = F.struct(
        F.col("notified_date").isNull().alias("_no_date"), "notified_date", "fnol_id",
        "channel", "catastrophe_flag")
    return (fnol.filter(F.col("claim_id").isNotNull())
            .groupBy("claim_id").agg(F.min(ordered).alias("_n"))
            .select("claim_id", "_n.channel", "_n.catastrophe_flag", "_n.notified_date"))


CLAIM_FACT_COLUMNS = (
    "claim_id", "policy_id", "party_id", "line_of_business", "region", "loss_date", "report_date",
    "claim_status", "cause_of_loss", "incurred_amount", "paid_amount", "reserve_amount",
    "currency", "fraud_score", "fraud_flag", "litigation_flag", "report_lag_days", "channel",
    "catastrophe_flag", "notified_date", "insured_name", "kyc_risk_rating", "is_open",
    "accident_year", "severity_band",
)


def fact_claim(claim: DataFrame, fnol: DataFrame, party: DataFrame) -> DataFrame:
    """Claims with first-notice details, insured, open flag, accident year and severity."""
    insured = party.select("party_id", F.col("legal_name").alias("insured_name"),
                           "kyc_risk_rating")
    incurred = F.col("incurred_amount")
    severity = (F.when(incurred >= 10_000_000, F.lit("SEVERE"))
                .when(incurred >= 1_000_000, F.lit("LARGE"))
                .otherwise(F.lit("ATTRITIONAL")))
    claim = claim.select(*CLAIM_FACT_COLUMNS[:17])
    joined = skew_safe_lookup(claim.join(first_notice(fnol), "claim_id", "left"), insured,
                              "party_id", counted=claim)
    return joined.select(
        *[c for c in CLAIM_FACT_COLUMNS[:20]], "insured_name", "kyc_risk_rating",
        F.col("claim_status").isin("OPEN", "REOPENED").alias("is_open"),
        F.year("loss_date").alias("accident_year"),
        severity.alias("severity_band"),
    )


TRIAGE_COLUMNS = (
    "claim_id", "policy_id", "insured_name", "line_of_business", "region", "claim_status",
    "incurred_amount",
    "paid_amount", "reserve_amount", "fraud_score", "fraud_flag", "litigation_flag",
    "report_lag_days", "cause_of_loss", "kyc_risk_rating", "triage_priority",
)


def fraud_triage(fact: DataFrame) -> DataFrame:
    """Claims needing fraud or litigation review, with a priority from the fraud score."""
    needs_review = (F.coalesce(F.col("fraud_flag"), F.lit(False))
                    | F.coalesce(F.col("litigation_flag"), F.lit(False))
                    | F.coalesce(F.col("report_lag_days") > 60, F.lit(False)))
    score = F.col("fraud_score")
    priority = (F.when(score >= 0.75, F.lit("P1")).when(score >= 0.55, F.lit("P2"))
                .otherwise(F.lit("P3")))
    return fact.filter(needs_review).withColumn("triage_priority", priority).select(*TRIAGE_COLUMNS)
