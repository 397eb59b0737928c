"""Language identification by a small convolutional network over bytes.

Filters of two to four bytes slide over windows of fixed length, each filter's strongest response
in a window is kept, and a softmax over those gives the window's languages. A text's language is
the one with the highest mean log-probability over all its windows. The network is trained
with numpy on a bounded sample of labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, through_pandas

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"
#: Training sees at most this many texts of a language, of at most this many characters each, and this many texts in all.
MAX_TEXTS, MAX_CHARS, MAX_SAMPLE = 600, 1_200, 60_000
STEPS, BATCH = 700, 96
_LETTER = regex.compile(r"\p{L}")


def windows(text: str) -> np.ndarray:
    """The text's bytes in lower case, in rows of ``WINDOW``; a last short row is filled from the bytes before it."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    if len(data) <= WINDOW:
        return np.pad(data, (0, WINDOW - len(data)))[None, :]
    whole = data[: len(data) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return whole if len(data) % WINDOW == 0 else np.vstack((whole, data[-WINDOW:]))


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        # A filter's weight for a byte at a place in it: convolution over one-hot bytes is a sum of table rows.
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter in each window, and where in the window it is."""
        best, places = [], []
        x = x.T  # places first, so that the maximum over them runs along memory
        for table in self.tables:
            n = len(x) - len(table) + 1
            response = table[0].take(x[:n], axis=0)
            for j in range(1, len(table)):
                response += table[j].take(x[j:j + n], axis=0)
            places.append(response.argmax(axis=0) if self.training else None)
            best.append(response.max(axis=0))
        return np.maximum(np.hstack(best), 0), places

    training = False

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        z = self.pooled(x)[0] @ self.out + self.bias
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def fit(self, x: np.ndarray, y: np.ndarray, seed: int = 5) -> ByteNetwork:
        rng, self.training = np.random.default_rng(seed), True
        weights = [*self.tables, self.out, self.bias]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        by_language = [np.flatnonzero(y == k) for k in range(len(self.languages))]
        for step in range(1, STEPS + 1):
            label = rng.integers(0, len(self.languages), BATCH)
            rows = np.array([rng.choice(by_language[k]) for k in label])
            batch = x[rows]
            hidden, places = self.pooled(batch)
            z = hidden @ self.out + self.bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(BATCH), label] -= 1
            p /= BATCH
            back = (p @ self.out.T) * (hidden > 0)
            grads = [np.zeros_like(t) for t in self.tables] + [hidden.T @ p + 1e-4 * self.out, p.sum(axis=0)]
            for k, place in enumerate(places):
                own = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(WIDTHS[k]):
                    np.add.at(grads[k][j], (np.take_along_axis(batch, place + j, axis=1), np.arange(FILTERS)[None, :]), own)
            rate = 0.02 * (1 - step / (STEPS + 1)) + 0.001
            for w, g, m, s in zip(weights, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
        self.training = False
        return self

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the whole text and its probability; ``und`` and 0 if it has no letter."""
        if text is None or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        x = windows(text)
        total = sum(self.log_probabilities(x[i:i + 256]).sum(axis=0, dtype=np.float64) for i in range(0, len(x), 256)) / len(x)
        p = np.exp(total - total.max())
        return self.languages[int(p.argmax())], float(p.max() / p.sum())


def fit_languages(docs: DataFrame, held_out: Column) -> ByteNetwork:
    """A network trained on rows of ``doc_id, text, lang`` with a language and text that are not held out.

    Of each language, the texts with the least hashes of their id are taken, and of a long text one
    passage at a hashed place. No labelled text gives a network that answers ``und`` only.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= MAX_TEXTS).orderBy("place", "lang").limit(MAX_SAMPLE).select("doc_id", "lang"))
    start = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - MAX_CHARS, F.lit(1))) + 1
    rows = (labelled.join(F.broadcast(chosen), ["doc_id", "lang"])  # at most MAX_SAMPLE ids
            .select("doc_id", "lang", F.substring("text", start.cast("int"), F.lit(MAX_CHARS)).alias("text")).collect())
    rows = sorted((r for r in rows if _LETTER.search(r.text)), key=lambda r: (r.doc_id, r.lang, r.text))
    languages = sorted({r.lang for r in rows})
    network = ByteNetwork(languages)
    if len(languages) > 1:
        parts = [windows(r.text) for r in rows]
        network.fit(np.vstack(parts), np.repeat([languages.index(r.lang) for r in rows], [len(p) for p in parts]))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row; only ``text`` is looked at.

    A null or empty text, or one without a letter, is ``und`` with score 0.
    """
    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [network.predict(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x for x, _ in found], "score": [s for _, s in found]})

    return through_pandas(docs.select("doc_id", "text"), predict, "doc_id string, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text of ``documents``. A fixed quarter of the ids, marked ``held_out``, trains nothing."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = fit_languages(docs, held_out)
    return identify_languages(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
