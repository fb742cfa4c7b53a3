"""Table changes expressed as DataFrame operations that return the next state of a table.

Plain Parquet has no MERGE, UPDATE or DELETE, so each change computes the new rows and
the caller writes them to a fresh location (see ``store.TableStore``). Keys are matched
with anti and semi joins, which Spark plans as shuffles on the key or, when adaptive
execution measures a side as small at run time, as broadcasts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.joins import among
from ledgerflow.sources.store import staged

#: How many repeated keys are broadcast at most, as hashes of 8 bytes.
REPEATED_KEYS = 1 << 22


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Target order and types; NULL for missing columns; extra columns dropped."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def evolve_and_backfill(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Adds absent columns and fills their NULLs with a default expression.

    Present non-NULL values are never overwritten, so applying it twice changes nothing.
    """
    out = df
    for name, default in defaults.items():
        if name in out.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), default))
        else:
            out = out.withColumn(name, default)
    return out


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys the target does not hold yet (what an idempotent append adds)."""
    return rows.join(target.select(*keys).distinct(), on=keys, how="left_anti")


def upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Matched rows are replaced whole, others inserted, nothing deleted.

    ``changes`` must hold one row per key.
    """
    kept = target.join(changes.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(changes.select(*target.columns))


def replace_keys(target: DataFrame, keys_df: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deletes every affected key, then adds its new rows, which may be none."""
    kept = among(target, keys_df, *keys, how="left_anti")
    return kept.unionByName(rows.select(*target.columns))


def replace_batch(target: DataFrame, rows: DataFrame, batch_col: str, batch_id: str) -> DataFrame:
    """Drops the batch's earlier rows and adds the new ones, so a replay does not duplicate."""
    kept = target.filter(~F.col(batch_col).eqNullSafe(F.lit(batch_id)))
    return kept.unionByName(rows.select(*target.columns))


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (a total order on ties).

    Implemented as a grouped ``max`` of a struct led by the order columns. The aggregate
    runs partially before the shuffle, so a key that repeats in a third of all rows is
    reduced map-side instead of landing whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_latest"))
    return packed.select(*keys, "_latest.*").select(*df.columns)


def _short_hash(key: str) -> Column:
    """Five bytes of a key's hash: fewer to move, and few enough keys share them by chance."""
    return F.shiftrightunsigned(F.xxhash64(key), 24)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Hashes of the keys that several rows have, as a stored table."""
    return staged(df.groupBy(_short_hash(key).alias("_repeated")).count().filter(F.col("count") > 1)
                  .select("_repeated"), "repeated")


def latest_by_few(df: DataFrame, key: str, order: list[str], max_repeated: int = REPEATED_KEYS,
                  repeated: DataFrame | None = None) -> DataFrame:
    """``latest_by`` for a stored table in which few keys repeat: only their rows are shuffled.

    Repeated keys are found from hashes of the key column alone. Two keys of equal hash count as
    repeated, which costs a comparison and changes nothing. If more than ``max_repeated`` repeat,
    all rows are shuffled. ``repeated`` are the table's ``repeated_keys`` where they are known.
    """
    hashed = _short_hash(key)
    if repeated is None:
        repeated = repeated_keys(df, key)
    if repeated.count() > max_repeated:
        return latest_by(df, [key], order)
    same = hashed == F.col("_repeated")
    once = df.join(F.broadcast(repeated), same, "left_anti")
    return once.unionByName(latest_by(df.join(F.broadcast(repeated), same, "left_semi"), [key], order))
