"""Repeatable samples: the same rows on every run and every cluster size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, key: str, n: int, seed: str = "42") -> DataFrame:
    """The ``n`` rows whose lower-case hex MD5 of ``seed || key`` is smallest (ties by key),
    with ``sample_rank`` 1..n in that order.

    The order is a pure function of the key, unlike ``rand`` or an unordered ``limit``.
    ``orderBy(...).limit(n)`` plans as a distributed top-k (each task keeps its own n best),
    so only n rows per task travel; numbering the n survivors is then a bounded window.
    """
    digest = F.md5(F.concat(F.lit(seed), F.col(key).cast("string")))
    top = (df.filter(F.col(key).isNotNull()).withColumn("_h", digest)
           .orderBy("_h", key).limit(n))
    ranked = top.withColumn("sample_rank", F.row_number().over(Window.orderBy("_h", key)))
    return ranked.drop("_h")
