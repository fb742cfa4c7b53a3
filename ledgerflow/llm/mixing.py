"""Mixing sources to target weights with hash-threshold histograms.

Each source has a budget of words. Documents get a fixed hash, words are summed by source and
the hash's leading bits, and the budget's threshold is the bucket where the running sum passes
it. Only that boundary bucket is refined by the next bits, until the threshold is exact to a
document. A document is taken if its hash lies under its source's threshold, so the mix needs
no sort, a rerun takes the same documents, and a larger budget only adds documents.

A budget above the source's size takes every document once or twice in whole, and the rest of
the budget by threshold; nothing is repeated more than three times.

Targets and thresholds are tables with one row per source, so a corpus may have a source for every
web host. Only sums over all sources reach Spark's driver.

A null text has no words. Documents without a source form a source of their own. The hash covers
doc_id and text, so documents without an id spread too; only equal rows are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.joins import skew_safe_lookup
from ledgerflow.llm.common import staged

MAX_REPEATS = 3
#: Each refinement splits a bucket by this many bits of the hash.
BITS, LEVELS = 10, 5
#: Rows per source that are broadcast; more are joined by a shuffle that spreads large sources.
BROADCAST_SOURCES = 1_000_000


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _of_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source, which has one row in ``sources``."""
    if sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        return rows.join(F.broadcast(sources), "key")
    return skew_safe_lookup(rows, sources, "key", "inner")


def with_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Gives ``weights`` to the sources in the order of their keys, "-" last, again and again."""
    place = F.monotonically_increasing_id()  # the partition, then 33 bits for the row in it
    ordered = staged(sources.withColumn("last", F.col("key") == "-").repartitionByRange("last", "key")
                     .sortWithinPartitions("last", "key").withColumn("place", place), "mix-sources")
    part = F.shiftright("place", 33)
    # One row per partition.
    before = (ordered.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
              .withColumn("before", F.sum("rows").over(Window.orderBy("part")) - F.col("rows")))
    number = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return (ordered.withColumn("part", part).join(F.broadcast(before.drop("rows")), "part")
            .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[
                (number % len(weights)).cast("int")])
            .select(*sources.columns, "weight"))


def with_targets(sources: DataFrame) -> DataFrame:
    """Shares the sum of all sizes by weight; no share exceeds three times its source's size, and what
    is above is shared among the others by weight. ``sources`` has size and weight."""
    most = MAX_REPEATS * F.col("size")
    filled = sources.filter("size > 0")
    total, weight = filled.agg(F.sum("size"), F.sum("weight")).first()
    if not total:
        return sources.withColumn("target", F.lit(0.0))
    left, full = total, 0
    while True:  # the share per weight only grows, so a full source stays full
        share = F.lit(float(left)) * F.col("weight") / F.lit(float(weight))
        now = filled.agg(F.count_if(share > most), F.sum(F.when(share > most, most)),
                         F.sum(F.when(share <= most, F.col("weight")))).first()
        if now[0] == full:
            return sources.withColumn("target", F.when(F.col("size") == 0, 0.0).otherwise(
                F.least(share, most.cast("double"))))
        full, left, weight = now[0], total - now[1], now[2]


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(key, edge): the hash below which each source's documents come nearest to its budget in words.
    ``budgets`` has key and left, which is less than the source's size."""
    found = budgets.withColumn("prefix", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        bucket = F.shiftright("hash", BITS * (LEVELS - level))
        sums = (_of_source(rows.select("key", "hash", "size"), found)
                .filter(F.shiftright(bucket, BITS) == F.col("prefix"))
                .groupBy("key", "left", bucket.alias("bucket")).agg(F.sum("size").alias("size")))
        # At most 2 ** BITS rows per source.
        until = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
        passed = (sums.withColumn("until", until).filter("until > left").groupBy("key").agg(F.min(F.struct(
            "bucket", "size", (F.col("left") - F.col("until") + F.col("size")).alias("left"))).alias("at")))
        found = staged(passed.select("key", "at.left", (F.col("at.bucket") + (
            (2 * F.col("at.left") > F.col("at.size")).cast("int") if level == LEVELS else 0))
            .alias("prefix")), "mix-thresholds")
    return found.select("key", F.col("prefix").alias("edge"))


def _key() -> Column:
    return F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), "source"))


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), "text"), 64 - BITS * LEVELS)


def _sizes(docs: DataFrame) -> DataFrame:
    return staged(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        word_count(F.col("text")).alias("size"), _key().alias("key"), _hash().alias("hash")),
        "mix-sizes")


def _plan(rows: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """One row per source: its size and target, how often every document is taken, and the hash
    below which documents are taken once more."""
    sources = with_targets(with_weights(rows.groupBy("key").agg(F.sum("size").alias("size")), weights))
    part = F.col("target") / F.when(F.col("size") > 0, F.col("size"))
    whole = F.coalesce(F.least(F.floor(part), F.lit(MAX_REPEATS)), F.lit(0)).cast("int")
    left = F.round(F.col("target") - F.col("whole") * F.col("size")).cast("long")
    planned = staged(sources.withColumn("whole", whole).withColumn("left", left)
                     .withColumn("whole", F.col("whole") + (  # a budget that rounds to the whole source
                         (F.col("size") > 0) & (F.col("left") >= F.col("size"))).cast("int")), "mix-plan")
    edges = _thresholds(rows, planned.filter(f"size > left and whole < {MAX_REPEATS}").select("key", "left"))
    return staged(planned.join(edges, "key", "left").select(
        "key", F.col("size").alias("source_size"), "target", "whole",
        F.coalesce("edge", F.lit(0)).alias("edge")), "mix-budgets")


def _repeats() -> Column:
    return F.col("whole") + (F.col("hash") < F.col("edge")).cast("int")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """(doc_id, source, size, source_size, target, repeats, taken) for every document.

    ``docs`` has doc_id, source and text. ``weights`` go to the sources in code-point order (null
    last), again and again. ``taken`` counts words, repeats included.
    """
    rows = _sizes(docs)
    return (_of_source(rows, _plan(rows, weights)).withColumn("repeats", _repeats())
            .withColumn("taken", F.col("size") * F.col("repeats"))
            .select("doc_id", "source", "size", "source_size", "target", "repeats", "taken"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it. Texts are not shuffled."""
    plan = _plan(_sizes(docs), weights).select("key", "whole", "edge")
    rows = docs.select(F.struct("*").alias("doc"), _key().alias("key"), _hash().alias("hash"))
    return (_of_source(rows, plan).withColumn("copy", F.explode(F.array_repeat(F.lit(0), _repeats())))
            .select("doc.*"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("repeats", "source")
