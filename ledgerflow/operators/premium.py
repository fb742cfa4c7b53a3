"""Premium earned over the days that a policy covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import period

TOTAL = "decimal(38,2)"


def _earned_until(day: Column) -> Column:
    """Cents earned by the start of ``day``, rounded half up by one integer division."""
    days = F.greatest(F.lit(0), F.least(F.datediff(day, "inception_date"), F.col("days")))
    wide = "decimal(38,0)"
    return F.call_function("div", (2 * F.col("cents") * days + F.col("days")).cast(wide),
                           (2 * F.col("days")).cast(wide))


def earned_premium(policy: DataFrame) -> DataFrame:
    """Written, earned and unearned premium by line of business, region and month.

    A premium is earned evenly from the inception day to the day before expiry, so each month
    earns the difference between two rounded running amounts and no cent is lost. Without a usable
    expiry date all is earned in the first month; without an inception date, in no month (NULL).
    """
    start = F.col("inception_date")
    expiry = F.when(F.col("expiry_date") > start, F.col("expiry_date")).otherwise(F.date_add(start, 1))
    months = F.sequence(F.trunc(start, "month"), F.trunc(F.date_sub("_expiry", 1), "month"),
                        F.expr("interval 1 month"))
    covered = (policy.filter(F.col("gross_written_premium") > 0)
               .withColumn("_expiry", expiry)
               .select("line_of_business", "region", "inception_date", "gross_written_premium",
                       (F.col("gross_written_premium") * 100).cast("decimal(20,0)").alias("cents"),
                       F.datediff("_expiry", start).alias("days"),
                       F.explode_outer(months).alias("month")))
    earned = _earned_until(F.add_months("month", 1)) - _earned_until(F.col("month"))
    first = F.col("month").isNull() | (F.col("month") == F.trunc(start, "month"))
    monthly = covered.select(
        "line_of_business", "region", period("month").alias("period"),
        F.when(first, F.col("gross_written_premium")).otherwise(0).alias("written"),
        F.when(F.col("month").isNull(), F.col("gross_written_premium"))
        .otherwise((earned.cast("decimal(20,0)") / 100).cast("decimal(18,2)")).alias("earned"))
    totals = monthly.groupBy("line_of_business", "region", "period").agg(
        F.sum("written").cast(TOTAL).alias("written_premium"),
        F.sum("earned").cast(TOTAL).alias("earned_premium"))
    # The window sees one row per group and month. Rows without a month come first and add nothing.
    until = Window.partitionBy("line_of_business", "region").orderBy("period")
    return totals.withColumn("unearned_premium", F.sum(
        F.col("written_premium") - F.col("earned_premium")).over(until).cast(TOTAL))
