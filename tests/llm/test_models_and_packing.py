"""Vector search, toxicity, packing and the pipeline, on rows made up for the tests."""
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import packing, toxicity, vector_search


def brute_nearest(vectors, queries, k):
    out = {}
    for q in queries:
        scores = [(-float(sum(np.float64(a) * np.float64(b) for a, b in zip(vectors[q], v))), i)
                  for i, v in vectors.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_exact_search_and_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8))
    vectors = {i: (centres[i % 20] + 0.2 * rng.normal(size=8)).astype(np.float32).tolist() for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 640)}
    odd = [(700, None), (701, [0.0] * 8), (702, [None] + [1.0] * 7), (703, [float("nan")] * 8),
           (None, [1.0] * 8), (0, vectors[0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    want = brute_nearest(vectors, [i for i in vectors if i % 20 == 0], 5)

    def search(factor):
        rows = vector_search.nearest(table, F.col("vec_id") % 20 == 0, 5, factor, shard_rows=200).collect()
        return {q: [(r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q]
                for q in want}
    assert search(1.0) == want
    rough = search(0.7)
    recall = np.mean([len({i for i, _ in rough[q]} & {i for i, _ in want[q]}) / 5 for q in want])
    assert recall >= 0.9


def test_search_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (20, [3.0, 4.0])], "vec_id long, embedding array<float>")
    rows = vector_search.nearest(table, F.col("vec_id") % 20 == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in rows) == [(0, 1, 20, 11.0), (20, 1, 0, 11.0)]
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        words, toxic = [f"w{rng.randrange(300)}" for _ in range(30)], i % 5 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(["idiot", "Trash!", "blorb"])
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(1000, None, None), (1001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = toxicity.category_labels(docs.filter("doc_id % 3 > 0"))
    found = toxicity.predict_toxicity(docs, known, ("insult", "contempt", "toxic")).collect()
    held_out = [r for r in found if r.doc_id % 3 == 0 and r.doc_id < 900]
    assert np.mean([r.toxic == (r.doc_id % 5 == 0) for r in held_out]) > 0.97
    assert not any(r.toxic for r in found if r.doc_id >= 1000)
    nobody = toxicity.predict_toxicity(docs, known.filter("toxic = 0"), ("toxic",))
    assert nobody.filter("toxic").count() == 0
    unlabelled = toxicity.predict_toxicity(docs, known.filter("toxic > 1"), ("insult", "toxic"))
    assert unlabelled.filter("not toxic").count() == docs.count()


TEXTS = ["Plain words, here.", "  two  spaces \n\n and\tmore ", "don't <|endoftext|> stop", "x<|endoftext|><|endoftext|>\n y",
         "é" * 50, "",
         "a\n b", "tail ", " \n x", "word " * 3000, "x y   z"]


def test_tokens_equal_the_tokenizer_and_pieces_round_trip(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.token_pieces(documents([*enumerate(TEXTS), (99, None)])).orderBy("doc_id", "piece").collect()
    for i, text in [*enumerate(TEXTS), (99, "")]:
        own = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in own), np.uint32).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert all(r.length == 2048 for r in own[1:]) and [r.start for r in own] == [
            sum(r.length for r in own[:k]) for k in range(len(own))]


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(6)
    lengths = [rng.randint(1, 100) for _ in range(500)]
    where, offsets = packing.best_fit(lengths, 100)
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 100) - length)
    assert len(set(where)) == len(rooms)
    for sequence in set(where):
        at = 0
        for offset, length in sorted((o, n) for w, o, n in zip(where, offsets, lengths) if w == sequence):
            assert offset == at
            at += length
        assert at <= 100


def test_documents_without_an_id_are_spread(documents, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    rows = packing.pack_documents(documents([(None, "same text")] * 400)).collect()
    groups = {r.sequence_id >> 32 for r in rows}
    assert len(rows) == 400 and len(groups) == 8
    assert len({(r.sequence_id, r.offset) for r in rows}) == 400


def test_packing_no_documents(documents):
    assert packing.pack_documents(documents([])).count() == 0


@pytest.mark.parametrize("stage", range(4))
def test_stages_return_the_columns_they_get(spark, documents, stage):
    docs = documents([(1, "some words here"), (1, "some words here"), (None, "no id"), (2, None)])
    result = corpus_pipeline.STAGES[stage][1](spark, docs, "")
    assert result.columns == docs.columns
    assert corpus_pipeline.STAGES[stage][1](spark, docs.limit(0), "").count() == 0
    kept = sorted(str(r.doc_id) for r in result.collect())
    assert stage != 1 or kept == ["1", "2", "None"]


def test_near_copies_are_told_apart_by_row(spark, documents):
    a, b, c, d = (" ".join(f"{name}{i * i}" for i in range(80)) for name in ("red", "oak", "sun", "ice"))
    docs = documents([(1, a), (2, a), (2, b), (3, c), (3, d), (None, c), (None, "no copy of it"), (4, b)])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, a), (2, b), (3, c), (3, d), (None, "no copy of it")}
    assert len(kept) == 5
