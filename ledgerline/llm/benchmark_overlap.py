"""Documents that hold a benchmark item, found by containment search with MinHash.

A short item inside a long document has a tiny similarity with the document as a whole. So
items are partitioned by size, and for each size class documents are searched in overlapping
windows twice as long as the class's largest item. Any passage of that size then lies whole in one window,
with a similarity high enough for MinHash: an item and a window that share one of 32 signature
coordinates are candidates. Items of fewer than ``SHORT_ITEM`` shingles would be too small a part of a window, so
any shared shingle makes them candidates. Each candidate is verified against the shingles of the whole document.

Words are compared in lower case and without punctuation. Shingles are 64-bit hashes of five words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, through_pandas

MIN_CONTAINMENT = 0.8
COORDINATES = 32
SHINGLE_WORDS = 5
SHORT_ITEM = 8
#: Items are searched for in blocks of about this many characters, one pass over the documents each.
BLOCK_CHARS = 20_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 63, (1, COORDINATES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Letters in lower case, digits, and all bytes of other scripts keep a word going; 0 ends it.
_WORD_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], dtype=np.uint8)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each window of five words; none for a text of fewer words.

    The hash of a window is a difference of running polynomial sums over the text's bytes, so a text costs
    a few array operations whatever its length.
    """
    raw = _WORD_BYTES[np.frombuffer((text or "").lower().encode("utf-8", "replace") + b" ", dtype=np.uint8)]
    data = raw[(raw != 0) | np.concatenate(([False], raw[:-1] != 0))]  # one 0 after each word
    ends = np.flatnonzero(data == 0)
    if len(ends) < SHINGLE_WORDS:
        return np.empty(0, dtype=np.uint64)
    starts = np.concatenate(([0], ends[:-1] + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)))))
    first, last = starts[: len(ends) - SHINGLE_WORDS + 1], ends[SHINGLE_WORDS - 1:]
    h = (sums[last] - sums[first]) * _powers(_INVERSE, len(data))[first]
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _coordinates(shingles: np.ndarray) -> np.ndarray:
    """One column of hashes for each coordinate; the least of a column over a set is the set's coordinate."""
    return shingles[:, None] * _FACTORS


def _middle_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(20)) & np.uint64((1 << 20) - 1)


def _items_at(index: tuple[np.ndarray, np.ndarray], values: np.ndarray) -> set[int]:
    """The items that an index of sorted keys has under any of the values."""
    keys, items = index
    values = np.unique(values)
    first, last = np.searchsorted(keys, values), np.searchsorted(keys, values, side="right")
    return {item for i, j in zip(first[first < last], last[first < last]) for item in items[i:j].tolist()}


class ItemIndex:
    """Benchmark items by size class, and by signature coordinate within a class."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids, self.shingles = [], []
        values: dict[int, list[tuple[np.ndarray, int]]] = {}
        short: list[tuple[np.ndarray, int]] = []
        for item_id, text in items:
            own = np.unique(shingle_hashes(text))
            if len(own):
                if len(own) < SHORT_ITEM:
                    short.append((own, len(self.ids)))
                else:
                    size = 1 << max(4, math.ceil(math.log2(len(own))))
                    values.setdefault(size, []).append((_coordinates(own).min(axis=0), len(self.ids)))
                self.ids.append(item_id)
                self.shingles.append(own)
        self.classes = {}
        for size, rows in values.items():
            keys = np.concatenate([v for v, _ in rows])
            order = np.argsort(keys, kind="stable")
            self.classes[size] = keys[order], np.repeat([i for _, i in rows], COORDINATES)[order]
        keys = np.concatenate([np.empty(0, np.uint64), *(own for own, _ in short)])
        order = np.argsort(keys, kind="stable")
        self.short = keys[order], np.repeat([i for _, i in short], [len(own) for own, _ in short])[order] if short else order
        #: Whether any key has some 20 bits at its middle: it rules out nearly all values of a document at once.
        self.known_bits = np.zeros(1 << 20, dtype=bool)
        for keys, _ in [self.short, *self.classes.values()]:
            self.known_bits[_middle_bits(keys)] = True

    def candidates(self, shingles: np.ndarray) -> set[int]:
        found: set[int] = set()
        if len(self.short[0]):
            found |= _items_at(self.short, shingles[self.known_bits[_middle_bits(shingles)]])
        if not len(shingles) or not self.classes:
            return found
        least = min(self.classes)
        # A long document is hashed in parts, so that memory stays small.
        part = least * 256
        blocks = np.concatenate([np.minimum.reduceat(_coordinates(x := shingles[i:i + part]), np.arange(0, len(x), least))
                                 for i in range(0, len(shingles), part)])
        for size, index in sorted(self.classes.items()):
            own = np.minimum.reduceat(blocks, np.arange(0, len(blocks), size // least))
            windows = np.minimum(own[:-1], own[1:]) if len(own) > 1 else own
            found |= _items_at(index, windows[self.known_bits[_middle_bits(windows)]])
        return found

    def contained(self, text: str | None, least: float) -> Iterator[tuple[object, float]]:
        shingles = shingle_hashes(text)
        found = self.candidates(shingles)
        whole = np.unique(shingles) if found else shingles
        for i in sorted(found):
            share = float(np.isin(self.shingles[i], whole, assume_unique=True).mean())
            if share >= least:
                yield self.ids[i], share


def find_benchmark_items(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Return ``doc_id, item_id, containment`` for each document that holds at least that share of an item.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are ignored. Items of fewer than
    five words, null or empty ones included, identify nothing and are never found. Repeated
    rows on either side give one result. Item texts reach the tasks in blocks of bounded size.
    """
    items = items.select("item_id", "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    docs = docs.select("doc_id", "text")
    schema = f"doc_id string, item_id {items.schema['item_id'].dataType.simpleString()}, containment double"

    def searched(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = ItemIndex(sorted(((r.item_id, r.text) for r in rows), key=str))

        def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                yield pd.DataFrame([(doc_id, *hit) for doc_id, text in zip(frame["doc_id"].astype(object), frame["text"])
                                    for hit in index.contained(text, min_containment)],
                                   columns=["doc_id", "item_id", "containment"])

        return through_pandas(docs, search, schema)

    found = searched(0)
    for block in range(1, blocks):
        found = found.union(searched(block))
    return found.distinct()


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return find_benchmark_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
