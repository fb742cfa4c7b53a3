"""Deduplication operators against brute force, on texts made up for the tests."""
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import common, minhash, paragraphs, simhash, suffix_dedup


def smallest_reachable(nodes, linked):
    """Component of every node, by comparing all pairs."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {n: find(n) for n in nodes}


def invented(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(words)]


def test_components(spark):
    rng = random.Random(3)
    edges = {(rng.randrange(90), rng.randrange(90)) for _ in range(50)} | {(i, i + 1) for i in range(100, 140)}
    want = smallest_reachable(sorted({n for e in edges if e[0] != e[1] for n in e}),
                              lambda a, b: (a, b) in edges or (b, a) in edges)
    got = common.components(spark.createDataFrame(sorted(edges), "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == want
    assert common.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_uses_the_hash_that_spark_has(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("one two three")).alias("h")).first()
    assert simhash.fingerprint(b" One\ttwo  THREE\n") == row.h
    assert simhash.fingerprint(b" \n") == 0


def test_simhash_groups_equal_all_pairs(documents):
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, "one"), (903, "one")]
    for i in range(40):
        words = invented(rng, 200)
        rows.append((i, " ".join(words)))
        for copy in range(i % 4):
            words[rng.randrange(200)] = "changed"
            rows.append((100 + 4 * i + copy, " ".join(words)))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    want = smallest_reachable(sorted(found), lambda a, b: (
        (found[a].fp ^ found[b].fp) & (2**64 - 1)).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == want
    assert len(set(want.values())) < len(rows)
    assert simhash.near_duplicates(documents([])).count() == 0


def plain_removal(texts, length=100):
    seen, kept = set(), []
    for text in texts:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                removed[i:i + length] = True
            seen.add(text[i:i + length])
        kept.append(bytes(np.frombuffer(text, np.uint8)[~removed]))
    return kept


@pytest.mark.parametrize("small_tasks, hot", [(False, 20_000), (True, 20_000), (True, 3), (False, 0)])
def test_substring_removal_equals_plain_search(documents, monkeypatch, small_tasks, hot):
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR", hot)  # 3 and 0 split anchors by whole strings
    if small_tasks:  # the same texts over many groups, buckets and sorts
        monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 3000)
        monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 9000)
        monkeypatch.setattr(suffix_dedup, "SORT_ROWS", 10)
    rng = random.Random(7)
    passage, rows = " ".join(invented(rng, 60)), [(0, None), (1, ""), (2, "x" * 99), (3, "x" * 350), (4, "ab" * 200)]
    for i in range(5, 45):
        parts = [" ".join(invented(rng, 40)), passage[i:i + 60 + 5 * i], " ".join(invented(rng, 20))]
        rows.append((i, "".join(parts)))
    rows += [(50, rows[10][1]), (51, rows[10][1][7:300]), (52, passage * 3)]
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(documents(rows)).collect()}
    want = plain_removal([(text or "").encode() for _, text in rows])
    assert [bytes(found[i].kept) for i, _ in rows] == want
    assert found[50].n_bytes and not found[50].kept


def test_substring_removal_of_repeated_rows_and_no_rows(documents):
    text = "".join(random.Random(1).choices("abcdefgh ", k=500))
    kept = [bytes(r.kept) for r in suffix_dedup.remove_repeats(documents([(1, text), (1, text)])).collect()]
    assert sorted(kept) == [b"", text.encode()]
    assert suffix_dedup.remove_repeats(documents([])).count() == 0


def test_substring_removal_in_a_text_longer_than_a_piece(documents):
    text = "".join(random.Random(2).choices("abcdefgh ", k=1_200_000))
    texts = [text[:300] + text[1_048_400:1_048_800], text + text[5_000:5_500] + text[1_048_500:1_048_700]]
    found = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(documents(enumerate(texts))).collect()}
    assert [found[0], found[1]] == plain_removal([t.encode() for t in texts])


def test_suffix_order_is_alphabetical():
    rng = np.random.default_rng(0)
    rows, group = rng.integers(0, 2, (400, 12), np.uint8), np.sort(rng.integers(0, 9, 400))
    order, shared = suffix_dedup.suffix_order(rows, group)
    assert (rows[order] == rows[np.lexsort((*rows.T[::-1], group))]).all()
    assert shared[0] == -1 and shared.max() == 12


def test_documents_without_id_are_spread_and_keep_one_copy(documents, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 2_000)
    rng = random.Random(16)
    shared = " ".join(invented(rng, 40)).encode()
    own = [" ".join(invented(rng, 30)).encode() for _ in range(40)]
    rows = [(None, (text + b"|" + shared + b"|").decode()) for text in own]
    kept = [bytes(r.kept) for r in suffix_dedup.remove_repeats(documents(rows)).collect()]
    assert len(kept) == 40 and sum(shared in k for k in kept) == 1
    # Texts that end in the same letters repeat these too, together with what follows.
    assert all(sum(text[:-8] in k for k in kept) == 1 for text in own)


@pytest.mark.parametrize("block", [paragraphs.BLOCK, 2])
def test_paragraph_groups_equal_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(paragraphs, "BLOCK", block)
    rng = random.Random(11)
    shared, rows = [invented(rng, 60) for _ in range(8)], [(98, None), (99, "short line\nshort line")]
    for i in range(40):
        words = list(shared[i % 8])
        for _ in range(i % 3):
            words[rng.randrange(60)] = f"new{i}"
        rows.append((i, "\n".join([" ".join(invented(rng, 30)), "  ".join(words).upper() if i % 2 else " ".join(words)])))
    texts = {(i, n): paragraphs.shingles(line.encode().lower().split())
             for i, text in rows for n, line in enumerate((text or "").split("\n")) if line.split()}
    component = smallest_reachable(sorted(texts), lambda a, b: len(texts[a] & texts[b]) >= 0.8 * len(texts[a] | texts[b]))
    sizes = list(component.values())
    want = {(*place, *first, place != first and place[0] != 99)  # short lines are listed, but stay
            for place, first in component.items() if sizes.count(first) > 1}
    assert (99, 1, 99, 0, False) in want
    found = paragraphs.duplicate_paragraphs(documents(rows)).filter("whole").collect()
    assert {tuple(r)[:5] for r in found} == want
    assert paragraphs.duplicate_paragraphs(documents([])).count() == 0


def test_short_and_wrapped_paragraphs(documents):
    rng = random.Random(12)
    short, long = " ".join(invented(rng, 9)), invented(rng, 60)

    def wrapped(width):
        return "\n".join(" ".join(long[i:i + width]) for i in range(0, 60, width))
    rows = [(1, f"{short}\n\n{wrapped(10)}"), (2, f"{wrapped(12)}\n \n{short}\n")]
    found = {tuple(r) for r in paragraphs.duplicate_paragraphs(documents(rows)).collect()}
    assert {r for r in found if r[4]} == {(2, 0, 1, 2, True, 0, 60, True)}
    assert (2, 6, 1, 0, False, 60, 69, True) in found


def test_short_lines_go_only_inside_a_longer_repeated_block(documents):
    rng = random.Random(15)
    lines = [" ".join(invented(rng, n)) for n in (20, 7, 16, 22)]
    heading = " ".join(invented(rng, 18))
    rows = [(i, "\n".join([" ".join(invented(rng, 40)), heading, " ".join(invented(rng, 40))])) for i in range(4)]
    rows += [(i, "\n".join([" ".join(invented(rng, 30)), *lines, " ".join(invented(rng, 30))])) for i in (5, 6)]
    found = paragraphs.duplicate_paragraphs(documents(rows)).filter("removed").collect()
    assert [(r.doc_id, r.first_doc_id, r.whole) for r in found] == [(6, 5, False)]
    assert 30 <= found[0].start <= 42 and 83 <= found[0].end <= 95


def test_passages_inside_other_text(documents):
    rng = random.Random(13)
    passages = [invented(rng, n) for n in (24, 40, 90)]
    rows = [(i, " ".join(invented(rng, 70 + i) + passages[i % 3] + invented(rng, 50))) for i in range(12)]
    rows[9] = (9, re.sub(r"((?:\S+ ){9})", r"\1\n", rows[9][1]))
    found = paragraphs.duplicate_paragraphs(documents(rows)).filter("removed").collect()
    spans = {r.doc_id: r for r in found}
    assert len(found) == len(spans) and set(spans) == set(range(3, 12))
    for i, r in spans.items():
        length = len(passages[i % 3])
        assert r.first_doc_id == i % 3 and not r.whole
        assert 70 + i <= r.start < r.end <= 70 + i + length
        assert r.end - r.start >= max(12, length - 24)


def test_a_passage_stays_somewhere_when_its_paragraph_goes(documents):
    rng = random.Random(14)
    text, passage = invented(rng, 400), invented(rng, 30)
    edited = text[:200] + passage + text[230:]
    other = invented(rng, 100) + passage + invented(rng, 100)
    rows = [(1, " ".join(text)), (2, " ".join(edited)), (3, " ".join(other))]
    found = paragraphs.duplicate_paragraphs(documents(rows)).filter("removed").collect()
    assert [(r.doc_id, r.whole) for r in found] == [(2, True)]


def plain_sets(rows):
    sets = {}
    for i, text in rows:
        words = [w.lower() for w in re.split(r"[ \t-\r]+", text or "") if w]
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    return sets


@pytest.mark.parametrize("small_blocks", [False, True])
def test_minhash_groups_equal_all_pairs(documents, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(minhash, "FAMILY_BLOCK", 3)
        monkeypatch.setattr(minhash, "KEY_BLOCK", 2)
        monkeypatch.setattr(minhash, "SAMPLE", 1)
        monkeypatch.setattr(minhash, "BROADCAST_ROWS", 0)
    rng = random.Random(15)
    rows = [(900, None), (901, " \n"), (902, "one"), (903, "ONE"), (904, "one two"), (905, "")]
    for i in range(60):
        words = invented(rng, rng.choice([5, 40, 150]))
        rows.append((i, " ".join(words)))
        for copy in range(i % 6):
            words[rng.randrange(len(words))] = f"changed{copy}"
            rows.append((100 + 8 * i + copy, "\t".join(words).upper() if copy == 2 else " ".join(words)))
    rows += [(i + 1000, text) for i, text in rows[6:40:3]]
    sets = plain_sets(rows)
    want = smallest_reachable(sorted(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0)
    found = minhash.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(found) == len(rows) > len(set(want.values())) + 40


def test_minhash_of_rows_without_id_long_texts_and_no_rows(documents):
    rng = random.Random(16)
    long = invented(rng, 300_000)
    rows = [(7, " ".join(long)), (None, " ".join(long[:-9])), (None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "x")]
    found = minhash.near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (-1, 3), (-1, 7), (3, 3), (3, 3), (7, 7)]
    assert minhash.near_duplicates(documents([])).count() == 0
    assert [r.component_id for r in minhash.near_duplicates(documents([(1, None)])).collect()] == [1]
