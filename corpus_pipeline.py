"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir) that works on everything its predecessor kept.
Its result is written as Parquet and read again, so a lost executor repeats one stage at most.
All but the last return the columns of documents.

Ids may repeat or be missing. Rows are told apart by id and text, and of equal rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import staged
from ledgerflow.llm.mixing import take_mix
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality import quality_rules
from ledgerflow.llm.secrets import redact_secrets
from ledgerflow.llm.simhash import near_duplicates


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    row = F.xxhash64("doc_id", "text")
    verdicts = quality_rules(docs.select(row.alias("doc_id"), "lang", "text"))
    rejected = verdicts.filter(~F.col("kept")).select(F.col("doc_id").alias("row"))
    rows = docs.select(row.alias("row"), F.struct("*").alias("doc"))
    return rows.join(rejected, "row", "left_anti").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies. Documents without
    an id come last."""
    row = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(row.alias("doc_id"), "text"))
    ids = docs.select(row.alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", row.alias("row"))
                      .alias("order")).distinct()
    members = found.select(F.col("doc_id").alias("row"), "component_id").distinct().join(ids, "row")
    firsts = members.groupBy("component_id").agg(F.min("order").alias("first"))
    copies = (members.join(firsts, "component_id").filter(F.col("row") != F.col("first.row"))
              .select("row"))
    rows = docs.select(row.alias("row"), F.struct("*").alias("doc"))
    return rows.join(copies, "row", "left_anti").dropDuplicates(["row"]).select("doc.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a placeholder; every document stays."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes from each source what its weight grants it, some documents repeatedly."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicate removal", drop_near_copies),
    ("secret removal", remove_secrets),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
