"""Reporting marts and dashboard datasets over facts, trial balances and the late log.

Every ratio is NULL when its denominator is zero. Marts round ratios half away from zero
on the exact decimal quotient; dashboard ratios are unrounded ratios of sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import mean_half_up, period_start, plain_ratio, ratio_half_up
from ledgerflow.schemas import BALANCE, TOTAL


def _zero():
    return F.lit(0).cast(TOTAL)


def actuarial_report(fact_clm: DataFrame, fact_pol: DataFrame) -> DataFrame:
    """Losses and claim counts by line and accident year against premium of the same year.

    Both sides are aggregated before the join, so the join is between two small summaries.
    """
    losses = fact_clm.groupBy("line_of_business", "accident_year").agg(
        F.sum("incurred_amount").cast(BALANCE).alias("incurred_losses"),
        F.sum("paid_amount").cast(BALANCE).alias("paid_losses"),
        F.sum("reserve_amount").cast(BALANCE).alias("outstanding_reserves"),
        F.count(F.lit(1)).alias("claim_count"),
    )
    premium = fact_pol.filter(F.col("policy_year").isNotNull()).groupBy(
        "line_of_business", F.col("policy_year").alias("accident_year")).agg(
        F.sum("gross_written_premium").cast(BALANCE).alias("earned_premium"))
    joined = losses.join(premium, ["line_of_business", "accident_year"], "left")
    return joined.select(
        "line_of_business", "accident_year", "earned_premium", "incurred_losses", "paid_losses",
        "outstanding_reserves", "claim_count",
        ratio_half_up("incurred_losses", "earned_premium", 4).alias("loss_ratio"),
    )


def risk_fraud_report(triage: DataFrame) -> DataFrame:
    return triage.groupBy("line_of_business", "region", "triage_priority").agg(
        F.count(F.lit(1)).alias("flagged_claims"),
        F.count_if(F.col("fraud_flag")).alias("fraud_flagged"),
        F.count_if(F.col("litigation_flag")).alias("litigated"),
        mean_half_up("fraud_score", 3).alias("avg_fraud_score"),
        F.sum("incurred_amount").cast(BALANCE).alias("incurred_at_risk"),
    )


def policy_report(fact_pol: DataFrame) -> DataFrame:
    agg = fact_pol.groupBy("line_of_business", "region", "policy_year").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_if(F.coalesce("is_inforce", F.lit(False))).alias("inforce_policies"),
        F.sum("gross_written_premium").cast(BALANCE).alias("gwp"),
        F.sum("net_premium").cast(BALANCE).alias("net_premium"),
    )
    return agg.withColumn("retention_ratio", ratio_half_up("net_premium", "gwp", 4))


def claims_report(fact_clm: DataFrame) -> DataFrame:
    return fact_clm.groupBy("line_of_business", "region", "claim_status", "severity_band").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("incurred_amount").cast(BALANCE).alias("incurred"),
        F.sum("paid_amount").cast(BALANCE).alias("paid"),
        F.sum("reserve_amount").cast(BALANCE).alias("reserves"),
        mean_half_up("report_lag_days", 1, scale=0).alias("avg_report_lag_days"),
    )


def _pnl(tb: DataFrame, period_col: str) -> DataFrame:
    """Pivot of balances by category per line, region and period (0 when absent)."""
    def cat(name: str):
        return F.coalesce(F.sum(F.when(F.col("gl_category") == name, F.col("balance"))), _zero()) \
            .cast(TOTAL)
    return tb.groupBy("line_of_business", "region", period_col).agg(
        cat("REVENUE").alias("premium_revenue"), cat("EXPENSE").alias("expenses"),
        cat("LOSS").alias("losses_paid"), cat("RESERVE").alias("reserves"),
    ).withColumn("underwriting_result",
                 (F.col("premium_revenue") - F.col("expenses") - F.col("losses_paid")
                  - F.col("reserves")).cast(TOTAL))


def finance_report(tb: DataFrame) -> DataFrame:
    """Booked P&L by line, region and posting month with loss, expense and combined ratios."""
    losses = F.col("losses_paid") + F.col("reserves")
    return _pnl(tb, "posting_period").select(
        "line_of_business", "region", "posting_period", "premium_revenue", "expenses",
        "losses_paid", "reserves", "underwriting_result",
        ratio_half_up(losses, "premium_revenue", 4).alias("loss_ratio"),
        ratio_half_up("expenses", "premium_revenue", 4).alias("expense_ratio"),
        ratio_half_up(losses + F.col("expenses"), "premium_revenue", 4).alias("combined_ratio"),
    )


def finance_report_by_origin(tbo: DataFrame) -> DataFrame:
    """Restated P&L by origin month: late losses land in the month they belong to."""
    losses = F.col("losses_paid") + F.col("reserves")
    return _pnl(tbo, "origin_period").select(
        "line_of_business", "region", "origin_period", "premium_revenue", "expenses",
        "losses_paid", "reserves", "underwriting_result",
        ratio_half_up(losses, "premium_revenue", 4).alias("loss_ratio"),
        ratio_half_up(losses + F.col("expenses"), "premium_revenue", 4).alias("combined_ratio"),
    )


def late_arrival_summary(log: DataFrame) -> DataFrame:
    keys = ["batch_id", "booking_date", "late_type", "entry_type", "gl_category",
            "line_of_business", "origin_period", "posting_period"]
    return log.groupBy(*keys).agg(
        F.count_distinct("claim_id").alias("claims"),
        F.sum("adjustment").cast(TOTAL).alias("adjustment"),
        mean_half_up("report_lag_days", 0, scale=0).alias("avg_report_lag_days"),
    )


def monthly_loss_ratios(report: DataFrame, period_col: str) -> DataFrame:
    """Unrounded loss and combined ratio per month over all lines and regions."""
    agg = report.groupBy(period_col).agg(
        F.sum("premium_revenue").alias("_premium"),
        F.sum(F.col("losses_paid") + F.col("reserves")).alias("_losses"),
        F.sum("expenses").alias("_expenses"),
    )
    return agg.select(
        F.col(period_col).alias("period"),
        plain_ratio("_losses", "_premium").alias("loss_ratio"),
        plain_ratio(F.col("_losses") + F.col("_expenses"), "_premium").alias("combined_ratio"),
    )


def booked_vs_restated(fin: DataFrame, fin_origin: DataFrame) -> DataFrame:
    """Months in both views whose loss ratios differ by more than 0.0001, in month order."""
    booked = monthly_loss_ratios(fin, "posting_period").select(
        "period", F.col("loss_ratio").alias("booked"))
    restated = monthly_loss_ratios(fin_origin, "origin_period").select(
        "period", F.col("loss_ratio").alias("restated"))
    return (booked.join(restated, "period")
            .filter(F.abs(F.col("restated") - F.col("booked")) > 0.0001)
            .orderBy("period"))


def top_restatements(fin: DataFrame, fin_origin: DataFrame, k: int = 50) -> DataFrame:
    """The k months with the largest restated-minus-booked loss ratio gap, in points."""
    booked = monthly_loss_ratios(fin, "posting_period").select(
        "period", F.col("loss_ratio").alias("booked_loss_ratio"))
    restated = monthly_loss_ratios(fin_origin, "origin_period").select(
        "period", F.col("loss_ratio").alias("restated_loss_ratio"))
    gap = F.col("restated_loss_ratio") - F.col("booked_loss_ratio")
    return (booked.join(restated, "period").filter(F.abs(gap) > 0.00005)
            .withColumn("restatement_pts", gap * 100)
            .orderBy(F.abs(gap).desc(), F.col("period").asc()).limit(k))


# Dashboard datasets -------------------------------------------------------------------

def finance_kpis(fin: DataFrame) -> DataFrame:
    agg = fin.agg(
        F.sum("premium_revenue").cast(TOTAL).alias("premium"),
        F.sum(F.col("losses_paid") + F.col("reserves")).cast(TOTAL).alias("claims_cost"),
        F.sum("expenses").cast(TOTAL).alias("expenses"),
        F.sum("underwriting_result").cast(TOTAL).alias("underwriting_result"),
    )
    return agg.select(
        "premium", "claims_cost", "expenses", "underwriting_result",
        plain_ratio("claims_cost", "premium").alias("loss_ratio"),
        plain_ratio(F.col("claims_cost") + F.col("expenses"), "premium").alias("combined_ratio"),
    )


BOOKED_VIEW = "Booked (posting period)"
RESTATED_VIEW = "Restated (origin period)"


def ratio_trend(fin: DataFrame, fin_origin: DataFrame, tb: DataFrame, months: int = 36) -> DataFrame:
    """Monthly loss and combined ratio for both views, from ``months`` before the latest
    booked month onwards. The latest month is a one-row aggregate joined to every row."""
    latest = tb.agg(F.max("posting_period").alias("_latest")).select(
        F.add_months(period_start("_latest"), -months).alias("_from"))
    booked = monthly_loss_ratios(fin, "posting_period").withColumn("view", F.lit(BOOKED_VIEW))
    restated = monthly_loss_ratios(fin_origin, "origin_period").withColumn("view", F.lit(RESTATED_VIEW))
    both = booked.unionByName(restated).withColumn("period_month", period_start("period"))
    return (both.crossJoin(latest).filter(F.col("period_month") >= F.col("_from"))
            .select("period_month", "view", "loss_ratio", "combined_ratio"))


def results_by_line(fin: DataFrame) -> DataFrame:
    agg = fin.groupBy("line_of_business").agg(
        F.sum("premium_revenue").cast(TOTAL).alias("premium"),
        F.sum(F.col("losses_paid") + F.col("reserves")).cast(TOTAL).alias("claims_cost"),
        F.sum("underwriting_result").cast(TOTAL).alias("underwriting_result"),
        F.sum("expenses").alias("_expenses"),
    )
    return agg.select(
        "line_of_business", "premium", "claims_cost", "underwriting_result",
        plain_ratio(F.col("claims_cost") + F.col("_expenses"), "premium").alias("combined_ratio"),
    )


def balance_trend(tb: DataFrame, months: int = 24) -> DataFrame:
    latest = tb.agg(F.max("posting_period").alias("_latest")).select(
        period_start("_latest").alias("_to"),
        F.add_months(period_start("_latest"), -months).alias("_from"))
    monthly = (tb.filter(F.col("posting_period").isNotNull())
               .groupBy("posting_period", "gl_category")
               .agg(F.sum("balance").cast(TOTAL).alias("balance"))
               .withColumn("period_month", period_start("posting_period")))
    return (monthly.crossJoin(latest)
            .filter((F.col("period_month") >= F.col("_from")) & (F.col("period_month") <= F.col("_to")))
            .select("period_month", "gl_category", "balance"))


def account_balances(tb: DataFrame) -> DataFrame:
    return tb.groupBy("account_code", "account_name", "gl_category").agg(
        F.sum("balance").cast(TOTAL).alias("balance"),
        F.sum("posting_count").cast("bigint").alias("postings"),
    )


def ceded_listing(ceded: DataFrame) -> DataFrame:
    return ceded.select("line_of_business", "treaty_type", "treaties", "ceded_premium",
                        "avg_ceded_share")


def late_kpis(log: DataFrame, calendar: DataFrame) -> DataFrame:
    def adj(entry: str):
        return F.coalesce(F.sum(F.when(F.col("entry_type") == entry, F.col("adjustment"))), _zero()) \
            .cast(TOTAL)
    from_log = log.agg(
        F.count_distinct("batch_id").alias("late_batches"),
        F.count_distinct("claim_id").alias("late_claims"),
        adj("PRIOR_PERIOD_ADJ").alias("prior_period_adj"),
        adj("LATE_ADJ").alias("open_period_adj"),
    )
    closed = calendar.filter(F.col("status") == "CLOSED").agg(
        F.count(F.lit(1)).alias("closed_periods"),
        F.max("posting_period").alias("closed_through"))
    return from_log.crossJoin(closed)


def adjustments_by_origin(log: DataFrame) -> DataFrame:
    return log.groupBy(period_start("origin_period").alias("origin_month"), "entry_type").agg(
        F.sum("adjustment").cast(TOTAL).alias("adjustment"))


def adjustments_by_type(log: DataFrame) -> DataFrame:
    return log.groupBy("late_type", "gl_category").agg(
        F.sum("adjustment").cast(TOTAL).alias("adjustment"),
        F.count_distinct("claim_id").alias("claims"))


def late_journal_listing(summary: DataFrame) -> DataFrame:
    return summary.select("batch_id", "booking_date", "late_type", "entry_type", "gl_category",
                          "line_of_business", "origin_period", "posting_period", "claims",
                          "adjustment", "avg_report_lag_days")


def period_listing(calendar: DataFrame) -> DataFrame:
    return calendar.select("posting_period", "status", "closed_at", "closed_by")
