"""Actuarial development and plan comparisons over the reporting facts.

All of them join summaries (one row per line and year, or line and month), never facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.columns import money, ratio_half_up
from ledgerflow.schemas import BALANCE, TOTAL

#: Which ledger categories make up the actual amount of a plan metric.
PLAN_METRICS = {"GWP": ("REVENUE",), "LOSS": ("LOSS", "RESERVE"), "EXPENSE": ("EXPENSE",)}


def reported_claims_triangle(fact_clm: DataFrame, valuation_year: int) -> DataFrame:
    """Cumulative reported claims and incurred losses by line, accident year and development year.

    Every accident year has all its cells up to the valuation year, empty ones included. A claim
    reported before its accident year counts in the first. Claims without a report date, or
    reported after the valuation year, are in no cell.
    """
    reported = F.year("report_date")
    cells = (fact_clm.filter(F.col("accident_year") <= valuation_year)
             .groupBy("line_of_business", "accident_year",
                      F.when(reported <= valuation_year,
                             F.greatest(reported - F.col("accident_year") + 1, F.lit(1)))
                      .alias("development_period"))
             .agg(F.count(F.lit(1)).alias("claims"), F.sum("incurred_amount").alias("incurred")))
    every_period = F.sequence(F.lit(1), F.lit(valuation_year) - F.col("accident_year") + 1)
    grid = cells.select("line_of_business", "accident_year").distinct().select(
        "*", F.explode(every_period).alias("development_period"),
        F.lit(0).cast("bigint").alias("claims"), F.lit(0).cast(BALANCE).alias("incurred"))
    keys = ["line_of_business", "accident_year", "development_period"]
    totals = (grid.unionByName(cells.filter("development_period is not null")).groupBy(*keys)
              .agg(F.sum("claims").alias("claims"), F.sum("incurred").alias("incurred")))
    so_far = (Window.partitionBy("line_of_business", "accident_year").orderBy("development_period")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return totals.select(
        *keys, F.sum("claims").over(so_far).cast("bigint").alias("claim_count"),
        F.sum("incurred").over(so_far).cast(BALANCE).alias("incurred_losses"))


def ultimate_loss_projection(actuarial: DataFrame, factors: DataFrame,
                             valuation_year: int) -> DataFrame:
    """Ultimate losses by line and accident year: as the losses so far project them, and as the
    premium lets expect them. ``ibnr`` is the reserve for claims not yet reported.

    ``factors`` has one row per factor id. Where several apply, the newest counts. Rows without a
    factor keep NULL projections.
    """
    place = ["line_of_business", "accident_year", "development_period"]
    chosen = factors.groupBy(*place).agg(
        F.max(F.struct("extract_ts", "factor_id", "ldf", "ultimate_loss_ratio")).alias("_factor"))
    chosen = chosen.select(
        *place, F.col("_factor.ldf").try_cast(DecimalType(8, 4)).alias("ldf"),
        F.col("_factor.ultimate_loss_ratio").try_cast(DecimalType(6, 3))
        .alias("ultimate_loss_ratio"))
    rows = actuarial.select(
        "line_of_business", "accident_year",
        (F.lit(valuation_year) - F.col("accident_year") + 1).cast("int").alias("development_period"),
        "incurred_losses", "earned_premium").join(chosen, place, "left")
    projected = F.round(F.col("incurred_losses") * F.col("ldf"), 2).cast(TOTAL)
    return rows.select(
        *place, "incurred_losses", "earned_premium", "ldf", "ultimate_loss_ratio",
        projected.alias("projected_ultimate"),
        (projected - F.col("incurred_losses")).cast(TOTAL).alias("ibnr"),
        F.round(F.col("earned_premium") * F.col("ultimate_loss_ratio"), 2).cast(TOTAL)
        .alias("expected_ultimate"))


def plan_vs_actual(plan: DataFrame, tb: DataFrame) -> DataFrame:
    """Planned against booked amounts by line, month and metric.

    ``plan`` has one row per plan line. Ledger months outside the plan are left out; months of
    the plan appear for every line that has either side. A metric that the ledger doesn't know has
    no actual amount.
    """
    keys = ["line_of_business", "period", "metric"]
    planned = plan.groupBy(*keys).agg(F.sum(money("planned_amount")).alias("planned"))
    metric = F.coalesce(*[F.when(F.col("gl_category").isin(*categories), F.lit(name))
                          for name, categories in PLAN_METRICS.items()])
    booked = tb.withColumn("metric", metric).filter(F.col("metric").isNotNull()).groupBy(
        "line_of_business", F.col("posting_period").alias("period"), "metric").agg(
        F.sum("balance").alias("actual"))
    months = planned.select(F.col("period").alias("_month")).distinct()
    booked = booked.join(months, booked["period"].eqNullSafe(months["_month"]), "left_semi")
    zero = F.lit(0).cast(TOTAL)
    both = (planned.unionByName(booked, allowMissingColumns=True).groupBy(*keys)
            .agg(F.coalesce(F.sum("planned"), zero).cast(TOTAL).alias("planned_amount"),
                 F.coalesce(F.sum("actual"), zero).cast(TOTAL).alias("_actual")))
    known = F.col("metric").isin(*PLAN_METRICS)
    return (both.withColumn("actual_amount", F.when(known, F.col("_actual")))
            .withColumn("variance", (F.col("actual_amount") - F.col("planned_amount")).cast(TOTAL))
            .select(*keys, "planned_amount", "actual_amount", "variance",
                    ratio_half_up("variance", "planned_amount", 4).alias("variance_ratio")))
