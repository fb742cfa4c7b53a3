"""From landed amounts to ledger accounts: every amount is posted, or accounted for.

Each table is summed in one pass to one row, so nothing but totals is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import money
from ledgerflow.operators.conform import dedup_latest
from ledgerflow.schemas import ENTITY_KEYS, TOTAL

MEASURES = ("source", "newest", "quarantined", "unposted", "ledger")


def _posted_amounts(entity: str) -> dict[str, Column]:
    """The amount that a row of the table brings to each account, before any posting rule."""
    if entity == "policy":
        return {"4000": money("gross_written_premium")}
    if entity == "claim":
        return {"5000": money("paid_amount"), "5100": money("reserve_amount")}
    fee_type = F.col("fee_type")
    return {"6100": F.when(fee_type == "BROKER_COMMISSION", money("amount")),
            "6200": F.when(fee_type.isin("TAX", "SURCHARGE", "POLICY_FEE"), money("amount"))}


def _totals(df: DataFrame, sums: dict[str, dict[str, Column]]) -> DataFrame:
    """One row per account with a column per measure; ``sums`` has amounts by account and
    measure. Measures that are not summed here are 0."""
    named = {f"{account}_{measure}": F.sum(amount)
             for account, amounts in sums.items() for measure, amount in amounts.items()}
    total = df.agg(*[value.cast(TOTAL).alias(name) for name, value in named.items()])
    zero = F.lit(0).cast(TOTAL)
    return total.select(F.inline(F.array(*[
        F.struct(F.lit(account).alias("account_code"), *[
            (F.coalesce(F.col(f"{account}_{m}"), zero) if m in amounts else zero).alias(m)
            for m in MEASURES])
        for account, amounts in sums.items()])))


def source_to_ledger(raw: dict[str, DataFrame], flagged: dict[str, DataFrame],
                     gl: DataFrame) -> DataFrame:
    """Per account: what the extracts hold, and where it went.

    ``raw`` and ``flagged`` have the tables policy, policy_fee and claim, as landed and as
    published with quality flags. Premiums and claim amounts are posted only above zero; fees
    always are. A ``difference`` other than 0 means that rows were lost or posted twice.
    """
    parts, accounts = [], []
    for entity in ("policy", "claim", "policy_fee"):
        amounts = _posted_amounts(entity)
        rejected = F.col("_dq_status") == "FAIL"
        parts += [
            _totals(raw[entity], {a: {"source": v} for a, v in amounts.items()}),
            _totals(dedup_latest(raw[entity], ENTITY_KEYS[entity]),
                    {a: {"newest": v} for a, v in amounts.items()}),
            _totals(flagged[entity], {a: {
                "quarantined": F.when(rejected, v),
                "unposted": F.when(~rejected & (v <= 0) & F.lit(entity != "policy_fee"), v)}
                for a, v in amounts.items()}),
        ]
        accounts += amounts
    parts.append(_totals(gl, {a: {"ledger": F.when(F.col("account_code") == a, F.col("amount"))}
                              for a in accounts}))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    sums = rows.groupBy("account_code").agg(*[F.sum(m).cast(TOTAL).alias(m) for m in MEASURES])
    superseded = (F.col("source") - F.col("newest")).cast(TOTAL)
    explained = superseded + F.col("quarantined") + F.col("unposted") + F.col("ledger")
    return sums.select(
        "account_code", F.col("source").alias("source_total"),
        superseded.alias("superseded_total"), F.col("quarantined").alias("quarantined_total"),
        F.col("unposted").alias("unposted_total"), F.col("ledger").alias("ledger_total"),
        (F.col("source") - explained).cast(TOTAL).alias("difference"))
