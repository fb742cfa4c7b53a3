"""Near-duplicates by shared word shingles, found through a Hamming join of MinHash signatures.

A document's set holds its distinct shingles of three words. Its signature has 30 symbols of 12
bits, each taken from the smallest of the set's hashes under another function, so two signatures
differ in about that share of symbols by which the sets differ. Signatures are cut into six
chunks of five symbols, and every chunk is indexed five times, each time with another symbol left
out. By the pigeonhole principle, signatures that differ in up to eleven symbols have a chunk
that differs in at most one, so they meet. Sets with 85 % in common differ in 4.5 symbols on
average; that such a pair nevertheless never meets has a chance of about 2 in 100,000.

Signatures that meet and agree in half of their symbols form families. Within a family the full
sets are compared, and links that are confirmed connect documents. Documents with equal sets are
one node from the start, so copies cost nothing. Large families are compared in pairs of blocks.

Shingles are compared by 64-bit hashes. Null texts and texts without words have an empty set, which is
linked with nothing; a text of one or two words is one shingle. Rows that repeat a doc_id are
linked by text. A row without an id takes part; its component has the smallest id there is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.joins import bounded_broadcast, skew_safe_lookup
from ledgerflow.llm.common import components, map_batches, staged, utf8

SHINGLE_WORDS = 3
PERCENT = 85
CHUNKS, SYMBOLS, BITS = 6, 5, 12
#: Families are made of signatures that differ in at most so many symbols.
FAR = CHUNKS * SYMBOLS // 2
SIGNATURE = [f"s{i}" for i in range(CHUNKS)]
#: Signatures that one task compares at a time, about 80 bytes each.
TASK_SIGNATURES = 1_000_000
#: Signatures that share a key, sets of a family, and shingles of a family that form one block.
KEY_BLOCK = 20_000
FAMILY_BLOCK = 2_000
FAMILY_SHINGLES = 4_000_000
#: Families' documents that are looked up by broadcast, about 40 bytes each.
BROADCAST_ROWS = 1_000_000
SAMPLE = 64

FUNCTIONS = np.random.default_rng(42).integers(0, 1 << 63, CHUNKS * SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: The lowest bit of every symbol in a chunk.
LOWEST = np.uint64(sum(1 << BITS * i for i in range(SYMBOLS)))


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes of a text's distinct shingles, in order; A-Z count as lower case."""
    from xxhash import xxh3_64_intdigest

    words = text.lower().split()
    if len(words) < size:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    joined = hashes[:len(words) - size + 1].copy()
    for i in range(1, size):
        joined ^= joined >> np.uint64(29)
        joined = joined * MIX + hashes[i:len(words) - size + 1 + i]
    return np.unique(joined * MIX)


def signature(found: np.ndarray) -> list[int]:
    """The symbols of a set that is not empty, five to a number."""
    least = np.full(len(FUNCTIONS), ~np.uint64(0))
    for i in range(0, len(found), 4096):
        part = found[i:i + 4096, None]
        part = part ^ part >> np.uint64(32)
        np.minimum(least, (part * FUNCTIONS).min(axis=0), out=least)
    symbols = (least * MIX >> np.uint64(64 - BITS)).reshape(CHUNKS, SYMBOLS)
    return (symbols << np.arange(0, BITS * SYMBOLS, BITS, dtype=np.uint64)).sum(axis=1).tolist()


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many symbols signatures differ."""
    x = a ^ b
    for shift in (6, 3):
        x = x | x >> np.uint64(shift)
    x = x | x >> np.uint64(1) | x >> np.uint64(2)
    return np.bitwise_count(x & LOWEST).sum(axis=-1, dtype=np.int64)


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row, n_shingles, node, s0 to s5) for every row of ``docs`` (doc_id, text). ``row`` is a
    hash of id and text, ``node`` one of the set, null if that is empty."""
    from xxhash import xxh3_64

    def run(rows: dict[str, list]) -> dict[str, list]:
        sets = [shingles(text, shingle_words) for text in rows.pop("bytes")]
        nodes = [int(np.uint64(xxh3_64(s.tobytes()).intdigest()).view(np.int64)) if len(s) else None for s in sets]
        found = [signature(s) if len(s) else [None] * CHUNKS for s in sets]
        return rows | {"n_shingles": [len(s) for s in sets], "node": nodes} | dict(
            zip(SIGNATURE, zip(*found))) if sets else rows | dict.fromkeys(["n_shingles", "node", *SIGNATURE], [])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), utf8().alias("bytes"))
    return map_batches(rows, run, "doc_id long, row long, n_shingles long, node long, "
                       + ", ".join(f"{s} long" for s in SIGNATURE))


def in_pairs_of_blocks(df: DataFrame, key: str, blocks: DataFrame) -> DataFrame:
    """``df`` with a column ``_meet``: every two rows with equal ``key`` share it at least once.
    ``blocks`` (key, blocks) says into how many blocks the rows of large keys are dealt."""
    block = F.pmod(F.xxhash64("node", F.lit(key)), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(None).cast("long")))
                      .otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = df.join(F.broadcast(blocks), key, "left").withColumn("_other", other)
    pair = F.xxhash64(key, F.least(block, "_other"), F.greatest(block, "_other"))
    return dealt.withColumn("_meet", pair).drop("blocks", "_other")


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly those of ``count`` items that near pairs connect. ``near`` tells
    which of several items are near to one. An item, once reached, is not compared again."""
    links, left = [], np.arange(count)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            hit = near(at, left)
            links += [(at, other) for other in left[hit]]
            reached.extend(left[hit])
            left = left[~hit]
    return links


def _groups(column: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of every run of two or more equal values."""
    starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
    ends = np.r_[starts[1:], len(column)]
    several = ends - starts > 1
    return zip(starts[several].tolist(), ends[several].tolist())


def _edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _link_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [np.stack([c.to_numpy() for c in b.columns], axis=1) for b in batches if len(b)]
    if not parts:
        return
    rows = np.concatenate(parts)
    rows = rows[np.argsort(rows[:, 0])]
    found, nodes = rows[:, 2:].view(np.uint64), rows[:, 1]
    pairs = []
    for start, end in _groups(rows[:, 0]):
        some = found[start:end]
        pairs += [(start + i, start + j) for i, j in spanning_links(
            end - start, lambda at, left: differing(some[at], some[left]) <= FAR)]
    if pairs:
        a, b = np.array(pairs).T
        a, b = np.unique(np.stack([nodes[a], nodes[b]]), axis=1)
        yield _edges(a, b)


def similar_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Spanning links between sets that have ``percent`` of their union in common."""
    sizes = np.array([len(s) for s in sets])
    members = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.r_[0, np.cumsum(sizes)]
    marked = np.zeros(members.max() + 1, bool)

    def near(at: int, left: np.ndarray) -> np.ndarray:
        own = members[starts[at]:starts[at + 1]]
        marked[own] = True
        if 2 * len(left) > len(sets):
            common = np.add.reduceat(marked[members], starts[:-1], dtype=np.int64)[left]
        else:
            common = np.array([np.count_nonzero(marked[members[starts[i]:starts[i + 1]]]) for i in left])
        marked[own] = False
        return 100 * common >= percent * (sizes[left] + len(own) - common)
    return spanning_links(len(sets), near)


def _link_sets(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            distinct = dict(waiting)
            nodes = np.array(list(distinct), np.int64)
            found = similar_links(list(distinct.values()), percent) if len(nodes) > 1 else []
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            return _edges(nodes[a], nodes[b])

        meet, waiting = None, []
        for batch in batches:  # in order of _meet
            for key, node, text_set in zip(*(c.to_pylist() for c in batch.columns)):
                if key != meet and waiting:
                    yield links()
                    waiting.clear()
                meet = key
                waiting.append((node, np.frombuffer(text_set, np.uint64)))
        if waiting:
            yield links()
    return run


def families(nodes: DataFrame) -> DataFrame:
    """(node, family) for all ``nodes`` (node, s0 to s5) whose signature has near ones."""
    def keyed(df: DataFrame) -> DataFrame:
        keys = [F.xxhash64(F.col(name).bitwiseAND(~(((1 << BITS) - 1) << BITS * out)), F.lit(SYMBOLS * i + out))
                for i, name in enumerate(SIGNATURE) for out in range(SYMBOLS)]
        return df.select(F.explode(F.array(*keys)).alias("key"), "node", *SIGNATURE)

    # Which keys are common is read off a part of the nodes; this steers only how they are dealt.
    common = (keyed(nodes.filter(F.pmod("node", F.lit(SAMPLE)) == 0)).groupBy("key").count()
              .filter(F.col("count") * SAMPLE > KEY_BLOCK)
              .select("key", F.ceil(F.col("count") * SAMPLE / KEY_BLOCK).alias("blocks")))
    tasks = max(1, round(nodes.count() * CHUNKS * SYMBOLS / TASK_SIGNATURES))
    met = in_pairs_of_blocks(keyed(nodes), "key", common).select("_meet", "node", *SIGNATURE)
    edges = met.repartition(tasks, "_meet").mapInArrow(_link_signatures, "a long, b long")
    return components(edges).withColumnRenamed("component", "family")


def confirmed_links(docs: DataFrame, members: DataFrame, percent: int = PERCENT,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(a, b): links between nodes of one family whose full sets are similar. ``members`` has (row,
    node, family, n_shingles), with one row of ``docs`` for every node."""
    large = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / FAMILY_BLOCK), F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES)).alias("blocks"))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), utf8().alias("bytes")).join(
        bounded_broadcast(members.select("row", "node", "family"), BROADCAST_ROWS), "row")
    sets = map_batches(texts.select("family", "node", "bytes"), lambda r: {
        "family": r["family"], "node": r["node"], "found": [shingles(t, shingle_words).tobytes() for t in r["bytes"]]},
        "family long, node long, found binary")
    dealt = in_pairs_of_blocks(sets, "family", large.filter("blocks > 1")).select("_meet", "node", "found")
    return dealt.repartition("_meet").sortWithinPartitions("_meet").mapInArrow(_link_sets(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document; component_id is the smallest doc_id
    that links reach, the document's own included. Linked are documents whose sets have at least
    ``percent`` (85 or more) of their union in common."""
    if percent < PERCENT:
        raise ValueError(f"signatures find sets that have {PERCENT} % or more in common")
    rows = staged(signatures(docs, shingle_words), "signatures")
    with_words = rows.filter("node is not null")
    nodes = staged(with_words.groupBy("node").agg(
        F.min("doc_id").alias("first"), F.min("row").alias("row"), F.min("n_shingles").alias("n_shingles"),
        *(F.min(s).alias(s) for s in SIGNATURE)), "nodes")
    members = staged(nodes.select("node", "row", "n_shingles").join(families(nodes), "node"), "families")
    linked = components(confirmed_links(docs, members, percent, shingle_words))
    of_node = nodes.select("node", "first").join(linked, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component"))
    firsts = of_node.groupBy("component").agg(F.min("first").alias("component_id"))
    found = staged(of_node.join(firsts, "component").select("node", "component_id"), "components")
    # Copies of one text may be a large share of all rows.
    columns = ("doc_id", "n_shingles", "component_id")
    return (skew_safe_lookup(with_words.select("doc_id", "row", "n_shingles", "node"), found, "node").select(*columns)
            .unionByName(rows.filter("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of shingles, its group of near-duplicates, and whether it is the one
    to keep. Documents without an id are kept only where none of the group has one."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
