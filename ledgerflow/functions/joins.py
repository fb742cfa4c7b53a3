"""Join helpers for lookups against dimensions when keys are skewed.

A fact table can concentrate a large share of its rows on one key (a fleet policy's fees,
its claims' insured, a producer writing a fifth of all business). In a shuffle join every
row of that key lands in one task. ``skew_safe_lookup`` finds such keys with a partial
aggregate, spreads their fact rows over salt values and replicates only those keys' dimension
rows to match; every other key joins as usual on salt 0. The number of salt values follows the
key's row count, so a task's share of a hot key stays the same as the data grows.

``bounded_broadcast`` broadcasts a side only after checking its row count against a bound,
so a table that grows past the bound silently falls back to a shuffle join.

``among`` narrows a large table to a list of keys and leaves its rows where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 1 << 20
#: Groups of keys that are counted first where a table can be read twice.
KEY_GROUPS = 1 << 14
#: Over how many salt values rows without a key are spread.
SPREAD = 1 << 12
#: How many keys are broadcast at most to narrow a table to them.
LISTED_KEYS = 1 << 20


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def among(df: DataFrame, keys: DataFrame, *key: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``key`` columns are listed in ``keys``, or with "left_anti" all others.

    Keys are far smaller than the rows they come from, so many more of them can be broadcast than
    Spark does unasked. Over ``LISTED_KEYS`` rows, the join is left to Spark."""
    listed = keys.select(*key)
    few = listed.limit(LISTED_KEYS + 1).count() <= LISTED_KEYS
    listed = listed.dropna().distinct()
    return df.join(F.broadcast(listed) if few else listed, list(key), how)


def hot_keys(fact: DataFrame, key: str, threshold: int = HOT_KEY_ROWS, stored: bool = False) -> DataFrame:
    """Keys with at least ``threshold`` rows, and how many salt values each needs (one per
    ``threshold`` / 4 rows). At most rows/threshold keys can qualify, so the result is small by
    construction and safe to broadcast.

    A ``stored`` table is read twice: groups of keys are counted first, and only keys of a group
    with ``threshold`` rows one by one, so that hardly any are shuffled."""
    fact = fact.filter(F.col(key).isNotNull()).select(key)
    if stored:
        group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).cast("int")
        full = fact.groupBy(group.alias("_group")).count().filter(F.col("count") >= threshold)
        fact = fact.join(F.broadcast(full.select("_group")), group == F.col("_group"), "left_semi")
    return (fact.groupBy(key).count()
            .filter(F.col("count") >= threshold)
            .select(F.col(key).alias("_hot_key"),
                    F.ceil(F.col("count") * 4 / threshold).cast("int").alias("_salts")))


def skew_safe_lookup(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                     threshold: int = HOT_KEY_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` for a ``dim`` with one row per key, with hot keys salted.

    Rows without a key match nothing and are spread over tasks too.

    Output columns are those of ``fact.join(dim, key, how)``. Where ``fact`` is costly to compute,
    ``counted`` is a stored table with the same key column to count keys in.
    """
    hot = F.broadcast(hot_keys(fact, key, threshold) if counted is None
                      else hot_keys(counted, key, threshold, stored=True))
    salts = F.when(fact[key].isNull(), F.lit(SPREAD)).otherwise(F.col("_salts"))
    salt_of_row = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), salts).cast("int")
    salted_fact = (fact.join(hot, fact[key] == hot["_hot_key"], "left")
                   .withColumn("_salt", F.coalesce(salt_of_row, F.lit(0)))
                   .drop("_hot_key", "_salts"))
    salted_dim = (dim.join(hot, dim[key] == hot["_hot_key"], "left")
                  .withColumn("_salt", F.explode(F.sequence(
                      F.lit(0), F.coalesce(F.col("_salts") - 1, F.lit(0)))))
                  .drop("_hot_key", "_salts"))
    joined = salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
    return joined.select(*[key] + [c for c in fact.columns if c != key]
                         + [c for c in dim.columns if c != key])
