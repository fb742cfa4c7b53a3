"""Parties that the source systems hold under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.graph import components
from ledgerflow.functions.joins import skew_safe_lookup
from ledgerflow.operators.quality import EMAIL_PATTERN


def comparable(column: str | Column) -> Column:
    """Text without regard to case and spacing; NULL if nothing is left."""
    column = F.col(column) if isinstance(column, str) else column
    text = F.lower(F.trim(F.regexp_replace(column.cast("string"), r"(?U)\s+", " ")))
    return F.when(text != "", text)


def party_matching(party: DataFrame, kyc: DataFrame) -> DataFrame:
    """Every party with the smallest id of its group of matches, the group's size, and whether any
    member needs a customer review.

    Two parties match by tax id, or by legal name together with e-mail, phone or birth date. All
    parties of one value are linked to its smallest id, not to each other, so a value that very
    many share costs one link each. Nobody is merged: ids stay as they are.
    """
    name = comparable("legal_name")
    email = F.when(F.col("email").rlike(EMAIL_PATTERN), comparable("email"))
    # Single spaces are the only white space left, so a line break parts the pieces safely.
    values = [F.concat(F.lit("tax\n"), comparable("tax_id"))] + [
        F.concat(F.lit(f"{kind}\n"), name, F.lit("\n"), value) for kind, value in (
            ("email", email), ("phone", comparable("phone")), ("birth", comparable("date_of_birth")))]
    held = (party.select("party_id", F.explode(F.array_compact(F.array(*values))).alias("value"))
            .select("party_id", F.sha2("value", 256).alias("value")))
    shared = (held.groupBy("value").agg(F.min("party_id").alias("first"), F.max("party_id").alias("last"))
              .filter("first < last").drop("last"))
    links = skew_safe_lookup(held, shared, "value", "inner").selectExpr("party_id a", "first b")
    groups = components(links).withColumnRenamed("node", "party_id")
    members = (party.select("party_id").join(groups, "party_id", "left")
               .join(kyc.select("party_id", "kyc_review_required"), "party_id", "left")
               .withColumn("master_party_id", F.coalesce("component", "party_id")))
    totals = members.groupBy("master_party_id").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.coalesce(F.bool_or("kyc_review_required"), F.lit(False)).alias("group_review_required"))
    return skew_safe_lookup(members.select("party_id", "master_party_id"), totals, "master_party_id",
                            "inner").select("party_id", "master_party_id", "group_size",
                                            "group_review_required")
