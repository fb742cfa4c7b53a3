"""How producers compare: business bound, commission and losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ratio_half_up
from ledgerflow.sources.tables import union_all

TOTAL = "decimal(38,2)"


def producer_scorecard(producer: DataFrame, quote: DataFrame, policy: DataFrame, fee: DataFrame,
                       claim: DataFrame) -> DataFrame:
    """One row per producer, with or without business; business of unknown producers, or of none,
    has rows of its own, so that totals agree with all quotes and policies.

    Fees and claims are summed per policy before they meet the policies, and everything is summed
    per producer before the parts meet, so neither a fleet policy nor a large producer fills a task.
    """
    def total(column: str):
        return F.sum(F.col(column).cast(TOTAL)).cast(TOTAL)

    commission = (fee.filter(F.col("fee_type") == "BROKER_COMMISSION").groupBy("policy_id")
                  .agg(total("amount").alias("billed_commission")))
    losses = claim.groupBy("policy_id").agg(total("incurred_amount").alias("incurred_losses"))
    placed = (policy.select("policy_id", "producer_id", "gross_written_premium")
              .join(commission, "policy_id", "left").join(losses, "policy_id", "left")
              .groupBy("producer_id").agg(
                  F.count(F.lit(1)).alias("policies"), total("gross_written_premium").alias("premium"),
                  total("billed_commission").alias("billed_commission"),
                  total("incurred_losses").alias("incurred_losses")))
    quoted = quote.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(F.coalesce(F.col("quote_status") == "BOUND", F.lit(False))).alias("bound_quotes"))
    known = producer.select("producer_id", "producer_name", "commission_rate")

    def summed(column: str, zero):
        return F.coalesce(F.sum(column), F.lit(0)).cast(zero).alias(column)

    # At most one row of each part per producer; a NULL id forms a group like any other.
    joined = union_all([known, quoted, placed]).groupBy("producer_id").agg(
        F.max("producer_name").alias("producer_name"), F.max("commission_rate").alias("_rate"),
        *[summed(c, "bigint") for c in ("quotes", "bound_quotes", "policies")],
        *[summed(c, TOTAL) for c in ("premium", "billed_commission", "incurred_losses")])
    agreed = F.round(F.col("premium").cast("decimal(30,2)") * F.col("_rate"), 2).cast(TOTAL)
    return joined.withColumn("agreed_commission", agreed).select(
        "producer_id", "producer_name", "quotes", "bound_quotes", "policies", "premium",
        "billed_commission", "agreed_commission",
        (F.col("billed_commission") - F.col("agreed_commission")).cast(TOTAL).alias("commission_variance"),
        "incurred_losses", ratio_half_up("incurred_losses", "premium", 4).alias("loss_ratio"))
