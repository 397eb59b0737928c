"""Ranks documents for each item of a query set by the words they share, with two hierarchies.

A term's weight falls with the number of documents that hold it, and each further occurrence in a document adds
less, the less the longer the document is. All scores are whole numbers, so ties are exact.

Most documents have no chance to be among the best for most items. To pass over them in batches, the items and the
documents of a task are each arranged in a tree. A node holds the largest value of each term among its members, so the
product of two nodes bounds the score of every pair below them. A pair of nodes whose bound is under the weakest score
that all of its items have already placed is left out with all that it holds; nothing else is.
The first such scores come from a part of the documents, and they rise as a task goes on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, written

TOP = 50
#: Items are searched for in blocks of at most so many items, and of about so many distinct terms.
BLOCK_ITEMS, BLOCK_TERMS = 256, 8192
#: Members of the lowest nodes, and numbers held at once for the documents of a tree.
ITEM_LEAF, DOC_LEAF, TREE_CELLS = 8, 32, 1 << 21
#: One document in so many gives the first scores to beat.
FIRST_PART = 16
#: Sums of this many products of a weight and an impact are exact in floating point.
EXACT_TERMS = 200_000
_PIECE = 1 << 20
_NO_ID = (1 << 63) - 1
_TERM = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> Iterator[bytes]:
    """The terms of a text in UTF-8: runs of digits, letters A-Z in lower case, and all characters beyond ASCII."""
    begin = 0
    while begin < len(text):
        # Long texts are taken in pieces that end between terms.
        end = begin + _PIECE
        while end < len(text) and _TERM[text[end]] != 32:
            end += 1
        yield from text[begin:end].translate(_TERM).split()
        begin = end


@dataclass(frozen=True)
class Block:
    """Some items: the number of each term, each item's terms, and later the terms' weights and the scores to beat."""

    numbers: dict[bytes, int]
    items: list[np.ndarray]
    n_docs: int = 0
    n_terms: int = 0
    weights: np.ndarray | None = None
    beaten: np.ndarray | None = None

    def matrix(self) -> np.ndarray:
        """Weights by item and term."""
        out = np.zeros((len(self.items), len(self.numbers)), dtype=float if len(self.numbers) <= EXACT_TERMS else np.int64)
        for row, own in zip(out, self.items):
            row[own] = self.weights[own]
        return out


def _blocks(items: DataFrame) -> Iterator[tuple[list, Block]]:
    ids, block = [], Block({}, [])
    for item_id, text in items.toLocalIterator():
        own = set(terms(text.encode()))
        if ids and (len(ids) == BLOCK_ITEMS or len(block.numbers) + len(own) > BLOCK_TERMS):
            yield ids, block
            ids, block = [], Block({}, [])
        ids.append(item_id)
        block.items.append(np.array([block.numbers.setdefault(t, len(block.numbers)) for t in sorted(own)], dtype=np.int64))
    if ids:
        yield ids, block


def _profile(numbers: dict[bytes, int]):
    """Task code: ``doc, text`` to the document's length in terms and its counts of the items' terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, own, counts = [], [0], [], []
            for text in batch.column("text"):
                found = Counter(map(numbers.get, terms(text.as_py())))
                sizes.append(found.total())
                found.pop(None, None)
                own.append(np.fromiter(found.keys(), dtype=np.int32, count=len(found)))
                counts.append(np.fromiter(found.values(), dtype=np.int32, count=len(found)))
                ends.append(ends[-1] + len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x))) for x in (own, counts)] if own else []
            if lists:
                yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sizes, pa.int64()), *lists], names=["doc", "n", "terms", "counts"])

    return run


def _similar_order(rows: np.ndarray) -> np.ndarray:
    """An order of rows in which similar ones are close: halves along the direction in which they differ most, again and again."""
    if len(rows) <= ITEM_LEAF:
        return np.arange(len(rows))
    centred = rows - rows.mean(axis=0)
    order = np.argsort(np.linalg.eigh(centred @ centred.T)[1][:, -1], kind="stable")
    half = len(rows) // 2 // ITEM_LEAF * ITEM_LEAF or ITEM_LEAF
    return np.concatenate([part[_similar_order(rows[part])] for part in (order[:half], order[half:])])


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """Of rows (item, score, document), each item's ``top`` best in order."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < top]


def _search(block: Block, top: int):
    """Task code: profiles to each item's best documents among those of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = block.matrix()
        order = _similar_order(weights.astype(float))
        weights, beaten = weights[order], block.beaten[order]
        nodes = range(0, len(order), ITEM_LEAF)
        node_weights = np.maximum.reduceat(weights, nodes)
        best = np.empty((3, 0), dtype=np.int64)
        size = max(1, TREE_CELLS // max(1, len(block.numbers)) // DOC_LEAF) * DOC_LEAF
        for batch in batches:
            n, doc = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("n", "doc"))
            own, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
            lengths = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(n)), lengths)
            norm = 50 + 50 * n * block.n_docs // max(block.n_terms, 1)
            impact = 1_000_000_000 * counts // (1000 * counts + 20 * norm[row])
            # Documents with the same leading term lie side by side, so that nodes hold similar ones.
            lead = np.full(len(n), -1)
            by_value = np.lexsort((impact * block.weights[own], row))
            last = np.cumsum(lengths)[lengths > 0] - 1
            lead[lengths > 0] = own[by_value[last]]
            placed = np.argsort(lead, kind="stable")[np.count_nonzero(lengths == 0):]
            place = np.full(len(n), -1)
            place[placed] = np.arange(len(placed))
            by_place = np.argsort(place[row], kind="stable")
            row, own, impact = place[row][by_place], own[by_place], impact[by_place]
            found = [best]
            for begin in range(0, len(placed), size):
                part = slice(*np.searchsorted(row, (begin, begin + size)))
                docs = np.zeros((min(size, len(placed) - begin), len(block.numbers)), dtype=weights.dtype)
                docs[row[part] - begin, own[part]] = impact[part]
                leaves = np.maximum.reduceat(docs, range(0, len(docs), DOC_LEAF))
                weakest = np.minimum.reduceat(beaten, nodes)
                open_nodes = np.flatnonzero(node_weights @ leaves.max(axis=0) >= weakest)
                bounds = node_weights[open_nodes] @ leaves.T >= weakest[open_nodes, None]
                for leaf in np.flatnonzero(bounds.any(axis=0)):
                    items = (open_nodes[bounds[:, leaf], None] * ITEM_LEAF + np.arange(ITEM_LEAF)).ravel()
                    items = items[items < len(order)]
                    used = np.flatnonzero(leaves[leaf])
                    own_weights = weights[np.ix_(items, used)]
                    able = own_weights @ leaves[leaf, used] >= beaten[items]
                    members = docs[leaf * DOC_LEAF:(leaf + 1) * DOC_LEAF, used]
                    scores = own_weights[able] @ members.T
                    i, j = np.nonzero(scores >= beaten[items[able], None])
                    found.append(np.stack((items[able][i], scores[i, j].astype(np.int64), doc[placed[begin + leaf * DOC_LEAF + j]])))
                if sum(f.shape[1] for f in found) > 4 * top * len(order) or begin + size >= len(placed):
                    best = _best(np.concatenate(found, axis=1), top)
                    found = [best]
                    full = np.flatnonzero(np.bincount(best[0], minlength=len(order)) == top)
                    beaten[full] = np.maximum(beaten[full], best[1, np.searchsorted(best[0], full, side="right") - 1])
        yield pa.RecordBatch.from_arrays([pa.array(order[best[0]]), pa.array(best[1]), pa.array(best[2])], names=["item", "score", "doc"])

    return run


def _ranked(profiles: DataFrame, block: Block, top: int) -> DataFrame:
    found = profiles.mapInArrow(_search(block, top), "item long, score long, doc long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, block: Block, top: int) -> DataFrame:
    profiles = written(docs.mapInArrow(_profile(block.numbers), "doc long, n long, terms array<int>, counts array<int>"), "term-profiles")
    n_docs, n_terms = profiles.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(block.numbers), dtype=np.int64)
    for term, count in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the block
        holders[term] = count
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * h + 1))) for h in holders.tolist()], dtype=np.int64)
    block = replace(block, n_docs=n_docs, n_terms=n_terms, weights=weights, beaten=np.ones(len(block.items), dtype=np.int64))
    some = profiles.where(F.pmod(F.xxhash64("doc"), F.lit(FIRST_PART)) == 0)
    for item, score in _ranked(some, block, top).where(F.col("rank") == top).select("item", "score").collect():  # at most one row for each item
        block.beaten[item] = score
    return _ranked(profiles, block, top)


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Return ``item_id, rank, doc_id, score``: the ``top`` documents with the highest scores above 0 for each item.

    Equal scores rank by ascending document id. Rows with one item id are parts of one item. Rows that repeat a document
    id are ranked each on its own, and a null id comes after all others. Null, empty and wordless texts match nothing.
    Document ids are whole numbers. Other columns are ignored. Without items or documents there are no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    whole = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    item_type, doc_type = items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType
    results = []
    for ids, block in _blocks(whole):
        if block.numbers:
            names = spark.createDataFrame(pa.table({"item": range(len(ids)), "item_id": ids}), f"item long, item_id {item_type}")
            results.append(_search_block(texts, block, top).join(F.broadcast(names), "item").select(
                "item_id", "rank", F.when(F.col("doc") != _NO_ID, F.col("doc")).cast(doc_type).alias("doc_id"), "score"))
    return reduce(DataFrame.union, results) if results else spark.createDataFrame(
        [], f"item_id {item_type}, rank int, doc_id {doc_type.simpleString()}, score long")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each item of ``benchmark``."""
    return best_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
