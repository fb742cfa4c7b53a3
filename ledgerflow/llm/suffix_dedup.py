"""Exact substring deduplication with a hash-compared suffix sort.

Every byte covered by a string of ``length`` bytes that also starts earlier (in a document with
a smaller id, or further left in the same one) is removed. Strings are judged on the input.

1. Each string of that length contains an anchor: its piece of ``GRAM`` bytes with the smallest
   hash. Equal strings have equal anchors at equal offsets, so only strings whose anchor occurs
   twice in the corpus can repeat. Consecutive strings mostly share an anchor and travel as one
   record, with the bytes around the anchor.
2. Records of equal anchors meet in one task, which sorts the suffixes that start at the
   anchors, and the reversed text before them. Comparisons look up prefix polynomial hashes and
   find the common extension by binary search, so each takes logarithmic time in a mergesort;
   the extensions of neighbours are then verified byte by byte.
3. Strings are equal if their right and left parts lie in the same run of either order. All but
   the first are repeats.

An anchor with very many records, such as one at the edge of a passage that many documents share,
would fill a task. Its strings are hashed whole instead, and only those that occur twice travel, each
to the task of its own hash.

Texts are spread over groups of bounded size once, and that shuffle serves every pass over them.
Records that repeat inside a group are settled there, so a passage that very many documents share
arrives once for each group, not for each document. Long texts are read in pieces that overlap.

A null text counts as empty. Rows that repeat a doc_id are separate documents, ordered by text.
Those without an id come last, in a fixed order, and are spread over the groups by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import utf8

LENGTH, GRAM = 100, 32
#: Bytes of text in a group, and anchors of how many bytes of text meet in a bucket.
GROUP_BYTES, BUCKET_BYTES = 8 << 20, 32 << 20
#: Bytes hashed at a time, and records sorted at a time.
CHUNK, SORT_ROWS = 1 << 20, 20_000
#: An anchor that occurs more often is split by whole strings.
HOT_ANCHOR = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15)
POSITION_BITS = 24
NO_ID = np.iinfo(np.int64).max


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def suffix_order(rows: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long byte strings within consecutive groups, and how many bytes each
    shares with the one before it in that order (-1 at the start of a group)."""
    n, width = rows.shape
    hashes = np.zeros((n, width + 1), np.uint64)
    np.cumsum((rows.astype(np.uint64) + np.uint64(1)) * _powers(int(BASE), width), axis=1,
              out=hashes[:, 1:])
    steps = [1 << bit for bit in reversed(range(width.bit_length()))]

    def before(a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        shared = np.zeros(len(a), np.int64)
        for step in steps:
            reach = np.minimum(shared + step, width)
            shared = np.where(hashes[a, reach] == hashes[b, reach], reach, shared)
        at = np.minimum(shared, width - 1)
        return np.where(shared == width, or_equal, rows[a, at] < rows[b, at])

    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, n])
    first, end = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
    order, run = np.arange(n), 1
    while run < sizes.max(initial=0):
        place = np.arange(n)
        within = place - first
        sibling = first + (within // run ^ 1) * run
        moving = np.flatnonzero(sibling < end)
        low = sibling[moving]
        high = np.minimum(low + run, end[moving])
        is_right = (within[moving] // run & 1).astype(bool)
        own = order[moving]
        passed = -low
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            goes = before(order[middle], own[open_], is_right[open_])
            low[open_] = np.where(goes, middle + 1, low[open_])
            high[open_] = np.where(goes, high[open_], middle)
        passed += low
        place[moving] = (first[moving] + within[moving] // (2 * run) * 2 * run
                         + within[moving] % run + passed)
        merged = np.empty_like(order)
        merged[place] = order
        order, run = merged, 2 * run

    def shared_bytes(order: np.ndarray) -> np.ndarray:
        differs = rows[order[1:]] != rows[order[:-1]]
        return np.r_[-1, np.where(differs.any(axis=1), differs.argmax(axis=1), width)]

    shared = shared_bytes(order)
    up = rows[order[1:], np.minimum(shared[1:], width - 1)] >= rows[
        order[:-1], np.minimum(shared[1:], width - 1)]
    same = group[1:] == group[:-1]
    if not up[same].all():  # a hash collision misled a comparison
        order = np.lexsort((*rows.T[::-1], group))
        shared = shared_bytes(order)
    shared[starts] = -1
    return order, shared


class Layout:
    """Offsets that follow from the string length."""

    def __init__(self, length: int):
        if length < 2 * GRAM:
            raise ValueError(f"strings must have at least {2 * GRAM} bytes")
        self.length = length
        self.reach = length - GRAM  # how far before its anchor a string can start
        self.record = np.dtype([
            ("anchor", "u8"), ("doc", "i8"), ("row", "i4"), ("group", "i4"), ("at", "i8"),
            ("low", "i2"), ("high", "i2"), ("bytes", "u1", self.reach + length)])


SPAN = np.dtype([("row", "i8"), ("start", "i8"), ("end", "i8")])
COUNTED = np.dtype([("hash", "u8"), ("count", "u4")])


class Runs(NamedTuple):
    """Runs of strings with a common anchor. Places count from the start of ``joined``; less
    ``offset`` they count from the start of the text."""
    joined: np.ndarray
    prefix: np.ndarray
    back: np.ndarray
    offset: np.ndarray
    row: np.ndarray
    anchor: np.ndarray
    place: np.ndarray
    start: np.ndarray
    last: np.ndarray

    def strings(self, hot: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of the run, the start and the hash of every string in the ``hot`` runs."""
        sizes = (self.last - self.start + 1)[hot]
        run = np.repeat(hot, sizes)
        start = self.start[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return run, start, _mix((self.prefix[start + length] - self.prefix[start]) * self.back[start])


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(row, begin, bytes) of the texts, in lists of about CHUNK bytes. Pieces of a long text overlap,
    so that each string lies in exactly one."""
    some, size = [], 0
    for row, text in enumerate(texts):
        for begin in range(0, len(text) - length + 1, CHUNK):
            some.append((row, begin, text[begin:begin + CHUNK + length - 1]))
            size += len(some[-1][2])
            if size >= CHUNK:
                yield some
                some, size = [], 0
    if some:
        yield some


def anchors(texts: list[bytes], layout: Layout) -> Iterator[Runs]:
    """The runs of strings with a common anchor, for a few texts at a time."""
    mask = np.uint64((1 << POSITION_BITS) - 1)
    for pieces in _pieces(texts, layout.length):
        rows, begins = np.array([p[:2] for p in pieces], np.int64).T
        sizes = np.array([len(p[2]) for p in pieces])
        joined = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
        size = len(joined)
        powers = _powers(int(BASE), size + 1)
        back = _powers(pow(int(BASE), -1, 1 << 64), size + 1)
        prefix = np.r_[np.uint64(0), np.cumsum((joined + np.uint64(1)) * powers[:-1])]
        grams = _mix((prefix[GRAM:] - prefix[:-GRAM]) * back[:size - GRAM + 1])
        least = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
        span, want = 1, layout.reach + 1
        while span < want:
            step = min(span, want - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = (least & mask).astype(np.int64)  # leftmost smallest piece of the string at i
        ends = np.cumsum(sizes)
        text = np.repeat(np.arange(len(pieces)), sizes)[:len(place)]
        fits = np.arange(len(place)) + layout.length <= ends[text]
        new = np.r_[True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])]
        start = np.flatnonzero(new & fits)
        last = np.minimum(np.r_[np.flatnonzero(new)[1:], len(place)][
            np.searchsorted(np.flatnonzero(new), start)] - 1, ends[text[start]] - layout.length)
        yield Runs(joined, prefix, back, (ends - sizes - begins)[text[start]], rows[text[start]],
                   grams[place[start]], place[start], start, last)


def _texts(table: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """A group's ids and texts, in the order that ranks repeats."""
    rows = sorted(zip(table["doc_id"].to_pylist(), table["bytes"].to_pylist()),
                  key=lambda r: (NO_ID if r[0] is None else r[0], r[1]))
    return np.array([NO_ID if i is None else i for i, _ in rows], np.int64), [t for _, t in rows]


def _parts(keys: np.ndarray, values: np.ndarray):
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    for start, end in zip(*(lambda s: (s, np.r_[s[1:], len(keys)]))(
            np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]]))):
        yield int(keys[start]), values[start:end]


def _records(ids: np.ndarray, texts: list[bytes], group: int, repeated: np.ndarray,
             hot: np.ndarray, strings: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Records of the runs whose anchor occurs more than once in the corpus, and of the repeated
    strings with a hot anchor; and the spans of those that only repeat an earlier record."""
    found, done = [np.zeros(0, layout.record)], [np.zeros(0, SPAN)]

    def settle(records: np.ndarray) -> np.ndarray:
        first, repeat = _settle(records, layout)
        again = records[repeat]
        done.append(_merge(_spans(again, again["at"] - again["high"], again["at"] - again["low"],
                                  layout.length)))
        return first

    for runs in anchors(texts, layout):
        is_hot = _member(runs.anchor, hot)
        run, start, string = runs.strings(np.flatnonzero(is_hot), layout.length)
        known = _member(string, strings)
        whole = np.flatnonzero(_member(runs.anchor, repeated) & ~is_hot)
        every = np.r_[whole, run[known]]
        starts, lasts = np.r_[runs.start[whole], start[known]], np.r_[runs.last[whole], start[known]]
        keys = np.r_[runs.anchor[whole], string[known]]
        for i in range(0, len(every), SORT_ROWS):
            part = slice(i, i + SORT_ROWS)
            at, first, last = every[part], starts[part, None], lasts[part, None]
            place = runs.place[at, None]
            out = np.zeros(len(at), layout.record)
            out["anchor"], out["row"], out["group"] = keys[part], runs.row[at], group
            out["doc"], out["at"] = ids[runs.row[at]], runs.place[at] - runs.offset[at]
            out["low"], out["high"] = (place - last)[:, 0], (place - first)[:, 0]
            around = place + np.arange(-layout.reach, layout.length)
            inside = (around >= first) & (around < last + layout.length)
            out["bytes"] = np.where(inside, runs.joined[np.where(inside, around, 0)], 0)
            found.append(settle(out))
    return settle(np.concatenate(found)), _merge(np.concatenate(done))


def _settle(records: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Splits records, in rank order, into first ones and whole repeats of an earlier one."""
    parts = [slice(i, i + SORT_ROWS) for i in range(0, len(records), SORT_ROWS)]
    powers = _powers(int(BASE), records["bytes"].shape[1])
    content = np.concatenate([np.zeros(0, np.uint64)] + [
        records["bytes"][part].astype(np.uint64) @ powers for part in parts])
    content = (content * BASE + records["anchor"]) * BASE + (
        records["low"] * 256 + records["high"]).astype(np.uint64)
    _, first, which = np.unique(content, return_index=True, return_inverse=True)
    twins = first[which]
    repeat = twins != np.arange(len(records))
    for part in parts:
        own, twin = records[part], records[twins[part]]
        repeat[part] &= ((twin["anchor"] == own["anchor"]) & (twin["low"] == own["low"])
                         & (twin["high"] == own["high"])
                         & (twin["bytes"] == own["bytes"]).all(axis=1))
    return records[~repeat], repeat


def _merge(spans: np.ndarray) -> np.ndarray:
    """The spans in order, with those that touch or overlap made one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["row"]))]
    begin, end = (spans["row"] << 32) + spans["start"], (spans["row"] << 32) + spans["end"]
    reach = np.maximum.accumulate(end)
    new = np.flatnonzero(np.r_[True, begin[1:] > reach[:-1]])
    out = spans[new]
    out["end"] = reach[np.r_[new[1:], len(spans)] - 1] & 0xFFFFFFFF
    return out


def _spans(records: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(records), SPAN)
    out["row"], out["start"], out["end"] = records["row"], first, last + length
    return out


def repeated_strings(records: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """(group, span) of all strings in the records that an earlier record holds too. Records are
    sorted by anchor and then by rank."""
    groups, spans = [], []
    right = suffix_order(records["bytes"][:, layout.reach:], records["anchor"])
    left = suffix_order(records["bytes"][:, :layout.reach][:, ::-1], records["anchor"])
    repeats = np.zeros((len(records), layout.reach + 2), bool)
    for offset in range(layout.reach + 1):  # of the anchor in the string
        valid = np.flatnonzero((records["low"] <= offset) & (offset <= records["high"]))
        if len(valid) < 2:
            continue
        key = np.zeros(len(records), np.int64)
        for (order, shared), need in ((right, layout.length - offset), (left, offset)):
            key[order] = key[order] * len(records) + np.cumsum(shared < need) - 1
        by_key = valid[np.argsort(key[valid], kind="stable")]
        again = key[by_key[1:]] == key[by_key[:-1]]
        repeats[by_key[1:][again], layout.reach - offset] = True
    edge = np.diff(np.pad(repeats, ((0, 0), (1, 0))).astype(np.int8), axis=1)
    (record, first), (_, after) = np.nonzero(edge == 1), np.nonzero(edge == -1)
    hit = records[record]
    begin = hit["at"] - layout.reach
    groups.append(hit["group"])
    spans.append(_spans(hit, begin + first, begin + after - 1, layout.length))
    return np.concatenate(groups), np.concatenate(spans)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every document: the removed runs of bytes as (start,
    end), and the bytes that remain. ``docs`` has doc_id and text."""
    layout = Layout(length)
    rows = docs.select(F.col("doc_id").cast("long"), utf8().alias("bytes"))
    total = rows.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    n_groups, n_buckets = total // GROUP_BYTES + 1, total // BUCKET_BYTES + 1
    grouped = rows.withColumn("group", F.pmod(
        F.xxhash64(F.coalesce("doc_id", F.xxhash64("bytes"))), F.lit(n_groups)).cast("int"))

    def by_bucket(group: int, found: list[np.ndarray]) -> pa.Table:
        """The group's different hashes, those that occur in it more than once with their number."""
        unique, count = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]),
                                  return_counts=True)
        out = []
        for bucket, i in _parts(unique % np.uint64(n_buckets), np.arange(len(unique))):
            often = i[count[i] > 1]
            counted = np.zeros(len(often), COUNTED)
            counted["hash"], counted["count"] = unique[often], count[often]
            out.append((bucket, group, unique[i][count[i] == 1].tobytes(), counted.tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(
            zip(*out) if out else [()] * 4, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            ["bucket", "group", "once", "often"])

    def list_anchors(table: pa.Table) -> pa.Table:
        return by_bucket(table["group"][0].as_py(),
                         [runs.anchor for runs in anchors(_texts(table)[1], layout)])

    def list_hot_strings(table: pa.Table, lists: pa.Table) -> pa.Table:
        hot = np.sort(np.frombuffer(b"".join(lists["hot"].to_pylist()), np.uint64))
        if not table.num_rows or not len(hot):
            return by_bucket(0, [])
        return by_bucket(table["group"][0].as_py(), [
            runs.strings(np.flatnonzero(_member(runs.anchor, hot)), length)[2]
            for runs in anchors(_texts(table)[1], layout)])

    def find_repeated(table: pa.Table) -> pa.Table:
        once = [np.frombuffer(b, np.uint64) for b in table["once"].to_pylist()]
        often = [np.frombuffer(b, COUNTED) for b in table["often"].to_pylist()]
        counted = np.concatenate(often)
        unique, which = np.unique(np.concatenate([*once, counted["hash"]]), return_inverse=True)
        total = np.bincount(which, np.r_[np.ones(len(which) - len(counted)), counted["count"]])
        repeated, hot = unique[total > 1], unique[total > HOT_ANCHOR]
        lists = [np.r_[a[_member(a, repeated)], b["hash"]] for a, b in zip(once, often)]
        return pa.table([table["group"], pa.array([a.tobytes() for a in lists], pa.binary()),
                         pa.array([a[_member(a, hot)].tobytes() for a in lists], pa.binary())],
                        ["group", "repeated", "hot"])

    def make_records(table: pa.Table, lists: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if table.num_rows and lists.num_rows:
            group = table["group"][0].as_py()
            first, done = _records(*_texts(table), group, *(
                np.sort(np.frombuffer(b"".join(lists[name].to_pylist()), np.uint64))
                for name in ("repeated", "hot", "strings")), layout)
            spans = done.tobytes()
            for bucket, part in _parts(first["anchor"] % np.uint64(n_buckets), first):
                out.append((bucket, group, part.tobytes(), spans))
                spans = b""
        return pa.table([pa.array(c, t) for c, t in zip(
            zip(*out) if out else [()] * 4, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            ["bucket", "group", "records", "spans"])

    def sort_suffixes(table: pa.Table) -> pa.Table:
        records = np.concatenate([np.frombuffer(b, layout.record)
                                  for b in table["records"].to_pylist()])
        records = records[np.lexsort((records["at"], records["group"], records["row"],
                                      records["doc"], records["anchor"]))]
        out = [(g, s) for g, s in zip(table["group"].to_pylist(), table["spans"].to_pylist()) if s]
        first, repeat = _settle(records, layout)
        again = records[repeat]
        spans = _spans(again, again["at"] - again["high"], again["at"] - again["low"], length)
        out += [(g, part.tobytes()) for g, part in _parts(again["group"], spans)]
        new = np.r_[True, first["anchor"][1:] != first["anchor"][:-1]][:len(first)]
        alone = new & np.r_[new[1:], True]
        records, new = first[~alone], np.flatnonzero(new[~alone])
        start = 0
        while start < len(records):  # whole anchors, about SORT_ROWS records at a time
            later = new[np.searchsorted(new, start + SORT_ROWS):]
            end = int(later[0]) if len(later) else len(records)
            groups, spans = repeated_strings(records[start:end], layout)
            out += [(g, part.tobytes()) for g, part in _parts(groups, spans)]
            start = end
        return pa.table([pa.array([g for g, _ in out], pa.int32()),
                         pa.array([s for _, s in out], pa.binary())], ["group", "spans"])

    def cut_spans(table: pa.Table, lists: pa.Table) -> pa.Table:
        ids, texts = _texts(table)
        removed: list[list[tuple[int, int]]] = [[] for _ in texts]
        for row, start, end in _merge(
                np.frombuffer(b"".join(lists["spans"].to_pylist()), SPAN)).tolist():
            removed[row].append((start, end))
        kept = []
        for text, cuts in zip(texts, removed):
            edges = [0, *(edge for cut in cuts for edge in cut), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pa.table([
            pa.array([None if i == NO_ID else i for i in ids.tolist()], pa.int64()),
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([[{"start": a, "end": b} for a, b in cuts] for cuts in removed],
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    by_group = grouped.groupBy("group")
    listed, lists = "bucket int, group int, once binary, often binary", (
        "group int, repeated binary, hot binary")
    repeated = (by_group.applyInArrow(list_anchors, listed)
                .groupBy("bucket").applyInArrow(find_repeated, lists))
    strings = (by_group.cogroup(repeated.groupBy("group")).applyInArrow(list_hot_strings, listed)
               .groupBy("bucket").applyInArrow(find_repeated, lists))
    known = repeated.withColumn("strings", F.lit(b"")).unionByName(strings.select(
        "group", F.lit(b"").alias("repeated"), F.lit(b"").alias("hot"),
        F.col("repeated").alias("strings")))
    spans = (by_group.cogroup(known.groupBy("group")).applyInArrow(
        make_records, "bucket int, group int, records binary, spans binary")
        .groupBy("bucket").applyInArrow(sort_suffixes, "group int, spans binary"))
    return by_group.cogroup(spans.groupBy("group")).applyInArrow(
        cut_spans, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, "
                   "kept binary")


def document_substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeats of 100 bytes and more leave of every document."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes",
                        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
