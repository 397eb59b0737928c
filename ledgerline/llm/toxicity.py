"""Toxicity scores from confirmed toxic texts and unlabelled text, by positive-unlabelled learning.

Unlabelled text holds toxic text too, so it can't serve as clean examples. The risk of a
classifier is estimated instead from the toxic examples, the unlabelled text and the share of toxic
text (the class prior), and the part that stands for clean text is kept from going below zero,
which would reward fitting single examples. The classifier is logistic over the presence of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, through_pandas

#: Bounds of the training sample and of the words that the classifier may weigh.
MAX_TOXIC, MAX_UNLABELLED, MAX_WORDS = 4_000, 12_000, 200
#: A word is weighed if its share among toxic and among unlabelled texts differs by so many standard errors.
MIN_DIFFERENCE = 4.5
STEPS = 400
#: Letters with their marks, numbers and underscores.
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}_]+")


def text_words(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


class WordClassifier:
    def __init__(self, vocabulary: list[str], prior: float):
        self.index = {w: i for i, w in enumerate(vocabulary)}
        self.prior = min(max(prior, 1e-4), 0.99)
        self.weights = np.zeros(len(vocabulary))
        self.bias = float(np.log(self.prior / (1 - self.prior)))

    def matrix(self, texts: list[list[str]]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.index)), np.float32)
        for row, found in enumerate(texts):
            x[row, [self.index[w] for w in found]] = 1
        return x

    def fit(self, toxic: np.ndarray, unlabelled: np.ndarray) -> WordClassifier:
        """Minimise ``prior * R(toxic, 1) + max(0, R(unlabelled, 0) - prior * R(toxic, 0))`` with logistic loss."""
        w = np.append(self.weights, self.bias).astype(np.float32)
        toxic, unlabelled = (np.hstack((x, np.ones((len(x), 1), np.float32))) for x in (toxic, unlabelled))
        mean, square = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, STEPS + 1):
            zt, zu = toxic @ w, unlabelled @ w
            pt, pu = 1 / (1 + np.exp(-zt)), 1 / (1 + np.exp(-zu))
            as_toxic = -self.prior * (1 - pt) @ toxic / len(toxic)
            clean_risk = np.logaddexp(0, zu).mean() - self.prior * np.logaddexp(0, zt).mean()
            as_clean = pu @ unlabelled / len(unlabelled) - self.prior * pt @ toxic / len(toxic)
            # Below zero the estimate only fits noise, so the step goes back up.
            grad = as_toxic + as_clean if clean_risk >= 0 else -as_clean
            grad[:-1] += 1e-4 * w[:-1]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            w -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.bias = w[:-1].astype(float), float(w[-1])
        return self

    def score(self, text: str | None) -> float:
        z = self.bias + sum(self.weights[self.index[w]] for w in text_words(text) & self.index.keys())
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> WordClassifier:
    """A classifier learned from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, without the held-out ids.

    The toxic examples are texts labelled 1, and the unlabelled text is drawn from all texts, whatever their label.
    The share of ones among non-null labels is the class prior. Without toxic examples every score is the lowest prior.
    """
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    toxic = known.where("toxic = 1").orderBy(*order).limit(MAX_TOXIC).select("doc_id", F.lit(1).alias("is_toxic"))
    rest = docs.where(~held_out).select("doc_id").orderBy(*order).limit(MAX_UNLABELLED).select("doc_id", F.lit(0).alias("is_toxic"))
    # Both parts of the sample are bounded by the limits above, so it is broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(toxic.union(rest)), "doc_id")
    found = texts.select("doc_id", "is_toxic", F.array_distinct(F.array_remove(
        F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{M}\p{N}_]+"), "")).alias("words"))
    found = found.persist()
    try:
        sizes = {r.is_toxic: r.n for r in found.groupBy("is_toxic").agg(F.count("*").alias("n")).collect()}
        n1, n0 = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
        share1, share0 = F.sum("is_toxic") / n1, F.sum(1 - F.col("is_toxic")) / n0
        both = (F.count("*") + 1) / (n1 + n0 + 2)
        counted = (found.select("is_toxic", F.explode("words").alias("word")).groupBy("word")
                   .agg(((share1 - share0) / F.sqrt(both * (1 - both) * (1 / n1 + 1 / n0))).alias("z")))
        chosen = (counted.where(F.abs("z") >= MIN_DIFFERENCE).orderBy(F.desc(F.abs("z")), "word").limit(MAX_WORDS)
                  .select("word").collect() if sizes.get(1) else [])
        classifier = WordClassifier([r.word for r in chosen], prior)
        if not chosen:
            return classifier
        known_words = F.array(*[F.lit(r.word) for r in chosen])
        rows = found.select("doc_id", "is_toxic", F.array_intersect("words", known_words).alias("words")).collect()
        rows.sort(key=lambda r: (r.is_toxic, str(r.doc_id)))
        x = classifier.matrix([r.words for r in rows])
        y = np.array([r.is_toxic for r in rows])
        return classifier.fit(x[y == 1], x[y == 0])
    finally:
        found.unpersist()


def score_toxicity(docs: DataFrame, classifier: WordClassifier) -> DataFrame:
    """Return ``doc_id, score`` for every row; only ``text`` is looked at. Null and empty texts get the score of no words."""
    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": [classifier.score(t) for t in frame["text"]]})

    return through_pandas(docs.select("doc_id", "text"), scored, "doc_id string, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every text of ``documents``. A fixed fifth of the ids, marked ``held_out``, trains nothing."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    classifier = fit_toxicity(docs, read(spark, tables_dir, "labels"), held_out)
    return score_toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
