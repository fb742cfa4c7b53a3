"""Spelling variants and aligned tokens against plain versions, on texts made up for the tests."""
import os
import random
import re
import zlib
from bisect import bisect_right
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from ledgerflow.llm import spelling, token_alignment


def plain_vocabulary(rows):
    counts = Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            if h % 97 == 0:
                at = h % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def plain_variants(rows):
    counts = plain_vocabulary(rows)
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_equal_all_pairs(documents):
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdeéÿ×", k=rng.randint(4, 9))) for _ in range(60)]
    rows = [(900, None), (901, ""), (902, "?!"), (None, " ".join(base) + " ÀÉ" * 9)]
    for i in range(150):
        words = rng.choices(base, weights=range(1, 61), k=60)
        words += [w[:k] + rng.choice(["", "b", w[k:k + 1] + "é"]) + w[k + 1:]
                  for w in words[:30] for k in [rng.randrange(len(w))]]
        rows.append((i, " 1".join(words).upper() if i % 3 else "\n".join(words)))
    rows += [rows[-1]] * 2
    want = plain_variants(rows)
    assert {tuple(r) for r in spelling.spelling_variants(documents(rows)).collect()} == want
    assert sum(form is not None for _, form, *_ in want) > 50
    assert any(form != root for _, form, root, *_ in want if form)


def test_very_long_words_and_no_words(documents):
    long = "abcdefghij" * 3000
    rows = [(i, w) for i, w in enumerate([long] * 9 + [long[1:]] * 3 + ["x" * 64] * 3 + ["x" * 65] * 6)]
    want = plain_variants(rows)
    assert len(want) == 4
    assert {tuple(r) for r in spelling.spelling_variants(documents(rows)).collect()} == want
    assert spelling.spelling_variants(documents([])).count() == 0
    assert spelling.spelling_variants(documents([(1, None)])).count() == 0


def test_edits_hold_every_neighbour():
    rng = np.random.default_rng(1)
    rows = rng.integers(1, 4, (50, 6)).astype(np.uint64)
    whole, near = spelling.edits(rows, 3)
    for row, found in zip(rows.tolist(), near):
        other = list(row)
        other.insert(rng.integers(7), int(rng.integers(1, 4)))
        assert spelling.edits(np.array([other], np.uint64), 3)[0][0] in found
        other = row[:2] + row[3:]
        assert spelling.edits(np.array([other], np.uint64), 3)[0][0] in found
    assert (near[:, 0] == whole).all()


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def plain_alignment(texts, tokenizers):
    """Whole texts through both tokenizers, and their tokens compared byte by byte."""
    a_model, b_model = tokenizers
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in printable]
    byte_of = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(rest)}
    docs = []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else
                   p.replace("▁", " ").encode() for p in pieces]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            docs.append(None)
            continue
        a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
        cuts = [0, *sorted(set(a_ends) & set(b_ends))]
        groups = ";".join("|".join(
            ",".join(map(str, ids[bisect_right(ends, x):bisect_right(ends, y)]))
            for ids, ends in ((a, a_ends), (b, b_ends))) for x, y in zip(cuts, cuts[1:]))
        # Tokens overlap if some byte belongs to both.
        of_byte = [[i for i, token in enumerate(tokens) for _ in token] for tokens in (a_bytes, b_bytes)]
        links = Counter((a[i], b[j]) for i, j in set(zip(*of_byte)))
        docs.append((len(a), len(b), len(cuts) - 1, links, groups))
    counts = Counter(pair for d in docs if d for pair in d[3])
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else (
        *d[:3], sum(d[3].values()), sum(t for p, t in d[3].items() if counts[p] == most[p[0]]),
        sum(t * counts[p] for p, t in d[3].items()), sha256(d[4].encode()).hexdigest()) for d in docs]


ODD = ["", None, " ", "  two  spaces ", "\n", "a\nb", "a\r\nb\n\n c \n", "tab\tand \x1c odd space", "it's 'tis",
       "<|endoftext|> a <s> </s> <unk> <0x41>", "▁ stands for a space", "é ﬁ ẛ̣",
       "\U0001f600\U0001f1e9\U0001f1ea 漢字かな", "الكتاب 12,5 €", "\x00 nul", "x" * 400, " leading", ".\n-\n-", "​　 a"]


@pytest.mark.parametrize("frequent", [400_000, 3])
def test_alignment_equals_comparison_of_all_tokens(documents, tokenizers, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices(["the ", "naïve ", "\n", " ", "straße", "Ωμ", "\U0001f600", "in", "..", "1999 ", "'s"], k=40))
                   for _ in range(60)] + ["the same"] * 2
    found = token_alignment.token_alignment(documents(list(enumerate(texts)))).collect()
    want = plain_alignment(texts, tokenizers)
    for r in found:
        assert tuple(r)[1:] == want[r.doc_id], repr(texts[r.doc_id])
    assert len(found) == len(texts) and sum(w[0] > 0 for w in want) > 60


def test_alignment_of_given_documents(spark, data_dir, tokenizers):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    rows = docs.collect()
    want = dict(zip([r.doc_id for r in rows], plain_alignment([r.text for r in rows], tokenizers)))
    assert {r[0]: tuple(r)[1:] for r in token_alignment.token_alignment(docs).collect()} == want


def test_alignment_of_no_documents_and_of_a_full_cache(documents, monkeypatch):
    assert token_alignment.token_alignment(documents([])).count() == 0
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    text = "one two three one four"
    whole = aligner.document(text)
    monkeypatch.setattr(token_alignment, "CACHED_PIECES", 1)
    assert aligner.document(text) == whole
    assert aligner.document("five one six")[0] and aligner.document(text) == whole
