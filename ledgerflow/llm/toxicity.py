"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other, and each model sees the probabilities of those
before it. In training these come from models that did not see the document (out-of-fold), so a
later model learns how far an earlier one can be trusted on new texts.

Features are whether a word occurs anywhere in the text. The words are those whose share of
documents differs most, in standard errors, between toxic and other labelled documents.

Models are fitted on a bounded sample of the labelled documents (``max_labelled``, chosen by a
hash of the id); every document is scored. Null texts count as empty. Null labels are not used.
Without any toxic or any other labelled document, all probabilities are those of the sample.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import map_batches, staged, utf8
from ledgerflow.llm.quality import WORD_TABLE

#: Terms that put a document labelled toxic into a category of its own.
CATEGORY_TERMS = {
    "insult": ("idiot", "moron", "loser", "clown", "scum", "fool", "jerk"),
    "contempt": ("worthless", "pathetic", "disgusting", "stupid", "trash", "useless"),
}
VOCABULARY, MIN_DOCUMENTS = 256, 3
FOLDS = 3


def category_labels(labelled: DataFrame) -> DataFrame:
    """Adds 0/1 columns for the categories to documents (text, toxic): a toxic document belongs
    to those of which it has a term."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), "[^a-z]+")
    return labelled.withColumns({
        name: (F.arrays_overlap(words, F.array(*map(F.lit, terms))) & (F.col("toxic") == 1))
        .cast("int") for name, terms in CATEGORY_TERMS.items()})


def text_words(text: bytes) -> set[bytes]:
    return set(text.translate(WORD_TABLE).split())


def choose_words(sample: DataFrame, label: str, size: int = VOCABULARY) -> list[bytes]:
    """The words that tell documents with ``label`` 1 from the others best. ``sample`` has bytes
    and the label; words are counted within batches first."""
    def count(rows: dict[str, list]) -> dict[str, list]:
        totals: Counter = Counter()
        hits: Counter = Counter()
        for text, is_hit in zip(rows["bytes"], rows[label]):
            words = text_words(text)
            totals.update(words)
            if is_hit:
                hits.update(words)
        return {"word": list(totals), "n": list(totals.values()), "hits": [hits[w] for w in totals]}

    n, n_hits = sample.agg(F.count("*"), F.coalesce(F.sum(label), F.lit(0))).first()
    if not 0 < n_hits < n:
        return []
    share = F.col("n") / n
    score = F.abs(F.col("hits") / n_hits - (F.col("n") - F.col("hits")) / (n - n_hits)) / F.sqrt(
        (share + 1 / n) * (1 - share + 1 / n) * (1 / n_hits + 1 / (n - n_hits)))
    counts = (map_batches(sample.select("bytes", label), count, "word binary, n long, hits long")
              .groupBy("word").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")))
    best = counts.filter(F.col("n") >= MIN_DOCUMENTS).orderBy(score.desc(), "word").limit(size)
    return [bytes(row.word) for row in best.select("word").collect()]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression (the last one is the intercept), by Newton steps."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    ridge = np.diag(np.r_[np.full(x.shape[1] - 1, penalty), 1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = probability(x[:, :-1], weights)
        slope = x.T @ (p - y) + ridge @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> list[np.ndarray]:
    """One model per column of ``labels``; model i takes the features and i earlier predictions."""
    models, fold = [], np.arange(len(x)) % folds
    for y in labels.T:
        out = np.zeros(len(x))
        for f in range(folds):
            rest = fold != f
            out[~rest] = probability(x[~rest], fit_logistic(x[rest], y[rest]))
        models.append(fit_logistic(x, y))
        x = np.column_stack([x, out])
    return models


def apply_chain(x: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    """Probabilities, one column per category."""
    first = x.shape[1]
    for weights in models:
        x = np.column_stack([x, probability(x, weights)])
    return x[:, first:]


def _occurrences(texts: list[bytes], place: dict[bytes, int]) -> np.ndarray:
    x = np.zeros((len(texts), len(place)))
    for row, text in enumerate(texts):
        x[row, [place[word] for word in text_words(text) & place.keys()]] = 1
    return x


def predict_toxicity(docs: DataFrame, labelled: DataFrame, categories: tuple[str, ...],
                     max_labelled: int = 10_000, threshold: float = 0.5) -> DataFrame:
    """(doc_id, p_<category>..., toxic) for every row of ``docs`` (doc_id, text).

    ``labelled`` has doc_id, text and a 0/1 column per category, in the order of the chain; the
    last one decides ``toxic``, by a probability above ``threshold``. Without labelled documents all
    probabilities are 0.5, and none is toxic.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in categories])
    sample = staged(labelled.filter(complete).orderBy(F.xxhash64("doc_id"), "doc_id")
                    .limit(max_labelled).select(utf8().alias("bytes"), *categories), "labelled")
    words = choose_words(sample, categories[-1])
    place = {word: i for i, word in enumerate(words)}

    def describe(rows: dict[str, list]) -> dict[str, list]:
        x = _occurrences(rows["bytes"], place)
        return {"x": [np.flatnonzero(row).tolist() for row in x]} | {c: rows[c] for c in categories}

    fields = ", ".join(f"{c} int" for c in categories)
    known = map_batches(sample.select("bytes", *[F.col(c).cast("int") for c in categories]),
                        describe, f"x array<int>, {fields}").collect()
    x = np.zeros((len(known), len(words)))
    for row, example in enumerate(known):
        x[row, example.x] = 1
    labels = np.array([[example[c] for c in categories] for example in known], float)
    models = fit_chain(x, labels.reshape(-1, len(categories)))

    def score(rows: dict[str, list]) -> dict[str, list]:
        p = apply_chain(_occurrences(rows["bytes"], place), models)
        return ({"doc_id": rows["doc_id"]} | {f"p_{c}": p[:, i] for i, c in enumerate(categories)}
                | {"toxic": p[:, -1] > threshold})

    fields = ", ".join(f"p_{c} double" for c in categories)
    return map_batches(docs.select(F.col("doc_id").cast("long"), utf8().alias("bytes")), score,
                       f"doc_id long, {fields}, toxic boolean")


def document_toxicity(spark: SparkSession, sf_dir: str, max_labelled: int = 10_000) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    sample = (labels.filter("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_labelled))
    labelled = category_labels(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return predict_toxicity(docs, labelled, (*CATEGORY_TERMS, "toxic"), max_labelled)
