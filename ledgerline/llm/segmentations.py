"""Distinct random segmentations of a text into the pieces of a SentencePiece vocabulary.

All ways to cut a text into pieces form a lattice, and each way has a probability: the product of
its pieces' weights. Training on several sampled segmentations makes a model robust to how words are cut.
Here the first ``k`` of all segmentations are taken in order of their log-probability plus Gumbel
noise, which is sampling without replacement. The search is best-first: a set of segmentations
that share a beginning has an exact random bound for its best member, so only the sets that hold the next
segmentation are opened. Each result comes with its inclusion score, to weigh it by.

Pieces never go across the start of a word, so the lattice is a chain of small ones, one for each word.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.llm.tables import read

SAMPLES = 2
#: A vocabulary made by merges ranks its pieces instead of weighing them: piece r then weighs 1 / (r + RANK_SHIFT), as word counts do.
RANK_SHIFT = 10
BYTE_WEIGHT = 1e-5
#: Texts are taken in parts of about this many characters, which share the lattices of their words.
PART_CHARS = 2_000_000
#: Beginnings whose chance is below exp(NEGLIGIBLE), about 2e-22, beside that of the whole text aren't searched for the next segmentation.
NEGLIGIBLE = -50.0
_SPACE, _CHAR_BITS = "▁", 21
#: A word with the spaces before it.
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+|\n")


class Segmenter:
    """The pieces of a vocabulary with their weights, as a tree of characters in arrays."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(self.processor.get_piece_size()) if not (
            self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i) or self.processor.is_unused(i))]
        scores = {i: self.processor.get_score(i) for i in ids}
        if all(s == int(s) for s in scores.values()):
            total = sum(1 / (RANK_SHIFT - s) for s in scores.values())
            scores = {i: -log((RANK_SHIFT - s) * total) for i, s in scores.items()}
        nodes, links = {"": 0}, []
        for piece in map(self.processor.id_to_piece, ids):
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    links.append((nodes[piece[:end - 1]] << _CHAR_BITS | ord(piece[end - 1]), len(nodes)))
                    nodes[piece[:end]] = len(nodes)
        self.links, self.children = np.array(sorted(links)).T.copy()
        self.roots = np.zeros(sys.maxunicode + 1, dtype=np.int32)  # the node of each single character, or 0
        single = self.links < 1 << _CHAR_BITS
        self.roots[self.links[single]] = self.children[single]
        self.piece, self.log_weight = np.full(len(nodes), -1, dtype=np.int32), np.zeros(len(nodes))
        for i in ids:
            node = nodes[self.processor.id_to_piece(i)]
            self.piece[node], self.log_weight[node] = i, scores[i]
        self.inner = np.zeros(len(nodes), dtype=bool)  # nodes that longer pieces pass through
        self.inner[self.links >> _CHAR_BITS] = True
        # What each piece stands for in a text, side by side.
        spelled = [bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace(_SPACE, " ").encode() if i in scores else b""
                   for i, piece in enumerate(map(self.processor.id_to_piece, range(self.processor.get_piece_size())))]
        self.spelling, self.sizes = np.frombuffer(b"".join(spelled), dtype=np.uint8), np.array([len(x) for x in spelled])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.byte_ids = np.array([self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)

    def matches(self, chars: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length from 1 on: the places where a piece of that length begins, its id and the logarithm of its weight.

        ``left`` counts the characters from a place to its word's end. A character that is no piece is spelled in bytes:
        its id is that of the byte, or the negative of its code point where it takes several bytes.
        """
        node = self.roots[chars].astype(np.int64)
        at, length = np.flatnonzero(node).astype(np.int32), 1
        node = node[at]
        while len(chars) and (len(at) or length == 1):
            if length > 1:
                wanted = node << _CHAR_BITS | chars[at + length - 1]
                link = np.minimum(np.searchsorted(self.links, wanted), len(self.links) - 1)
                known = self.links[link] == wanted
                at, node = at[known], self.children[link[known]]
            whole = self.piece[node] >= 0
            places, ids, weights = at[whole], self.piece[node[whole]], self.log_weight[node[whole]]
            if length == 1:
                spelled = np.ones(len(chars), dtype=bool)
                spelled[places] = False
                spelled = np.flatnonzero(spelled)
                codes = chars[spelled]
                places, weights = np.concatenate((places, spelled)), np.concatenate((weights, np.full(len(spelled), log(BYTE_WEIGHT))))
                ids = np.concatenate((ids, np.where(codes < 128, self.byte_ids[codes & 127], -codes)))
            yield places, ids, weights
            more = self.inner[node] & (left[at] > length)
            at, node, length = at[more], node[more], length + 1

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """``ids`` with each negative code point replaced by the ids of its bytes."""
        odd = ids < 0
        if not odd.any():
            return ids
        spelled = [chr(-i).encode("utf-8", "replace") for i in ids[odd].tolist()]
        sizes = np.ones(len(ids), dtype=np.int64)
        sizes[odd] = [len(s) for s in spelled]
        out = np.repeat(ids, sizes)
        out[np.repeat(odd, sizes)] = self.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return out

    def decode_all(self, pieces: list[np.ndarray]) -> Iterator[bytes]:
        """The texts in UTF-8 that some lists of pieces stand for, each without the space that goes before a text."""
        ids = np.concatenate(pieces)
        sizes = self.sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        text = self.spelling[np.repeat(self.begins[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        bounds = ends[np.cumsum([0, *map(len, pieces)])].tolist()
        return (text[a + 1:b] for a, b in zip(bounds, bounds[1:]))

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


class Lattice:
    """All ways to cut the words of some texts into pieces.

    Each place in a distinct word is a state, and each piece that can begin there an edge to a later state, or to -1 at the
    word's end. States are numbered by their distance from that end, so the weights of all ways onward are summed for one distance at a time.
    """

    def __init__(self, segmenter: Segmenter, texts: Iterable[str | None]):
        # A space goes before each text, as the vocabulary expects.
        cut = [_WORD.findall(_SPACE + text.replace(" ", _SPACE)) if text else [] for text in texts]
        distinct = dict.fromkeys(chain.from_iterable(cut))
        self.segmenter = segmenter
        sizes = np.fromiter(map(len, distinct), dtype=np.int64, count=len(distinct))
        ends = np.cumsum(sizes)
        chars = np.frombuffer("".join(distinct).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
        left = np.repeat(ends, sizes) - np.arange(len(chars))
        state = np.empty(len(chars), dtype=np.int32)
        state[np.argsort(left.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable")] = np.arange(len(chars), dtype=np.int32)
        #: The first state of each word of each text.
        begins = dict(zip(distinct, state[ends - sizes].tolist()))
        self.starts = [np.array([begins[word] for word in words], dtype=np.int32) for words in cut]

        found = list(segmenter.matches(chars, left))
        count = np.zeros(len(chars), dtype=np.int64)
        for places, _, _ in found:
            count[state[places]] += 1
        self.first = np.concatenate(([0], np.cumsum(count)))
        free, total = self.first[:-1].copy(), int(self.first[-1])
        self.log_p, self.piece, self.onward = np.empty(total), np.empty(total, dtype=np.int32), np.full(total, -1, dtype=np.int32)
        while found:  # the longest pieces, which are mostly the likeliest, come first
            length = len(found)
            places, ids, weights = found.pop()
            own = state[places]
            edge = free[own]
            free[own] += 1
            self.log_p[edge], self.piece[edge] = weights, ids
            inner = left[places] > length
            self.onward[edge[inner]] = state[places[inner] + length]

        # The log weight of all ways from a state to the end; the last is that of the end itself. Logarithms hold the weights of words of any length.
        ahead, self.share = np.zeros(len(chars) + 1), np.empty(total)
        begin = 0
        for end in np.cumsum(np.bincount(left)[1:]).tolist():
            edges, first = slice(self.first[begin], self.first[end]), self.first[begin:end] - self.first[begin]
            log_p, sizes = self.log_p[edges], count[begin:end]
            log_p += ahead[self.onward[edges]]
            most = np.maximum.reduceat(log_p, first)
            log_p -= np.repeat(most, sizes)
            weight = np.exp(log_p)
            sums = np.add.reduceat(weight, first)
            log_p -= np.repeat(np.log(sums), sizes)
            ahead[begin:end] = most + np.log(sums)
            #: The share of a state's edges up to each edge.
            upto = np.cumsum(weight / np.repeat(sums, sizes))
            self.share[edges] = upto - np.repeat(np.arange(end - begin), sizes)
            begin = end
        self.share[self.first[1:] - 1] = 2.0

    def _walk(self, states: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Random edges from each state to the end of its word, word after word."""
        share, onward, first = self.share, self.onward, self.first
        words, edges, at = [], [], np.arange(len(states), dtype=np.int32)
        while len(at):
            chosen, u = first[states], rng.random(len(at))
            over = (share[chosen] < u).nonzero()[0]
            while len(over):
                further = chosen[over] + 1
                chosen[over] = further
                over = over[share[further] < u[over]]
            words.append(at)
            edges.append(chosen)
            states = onward[chosen]
            going = states >= 0
            at, states = at[going], states[going]
        return np.concatenate(edges)[np.concatenate(words).argsort(kind="stable")] if words else np.empty(0, dtype=np.int64)

    def sample(self, words: np.ndarray, k: int, seed: int) -> list[tuple[np.ndarray, float, float]]:
        """At most ``k`` distinct segmentations of a text, given by its states: piece ids, log-probability and log inclusion score."""
        if not len(words):
            return [(np.empty(0, dtype=np.int32), 0.0, 0.0)]
        rng = np.random.default_rng(seed)
        log_p, onward, first = self.log_p, self.onward, self.first
        queue: list[tuple] = []

        def bound(log_mass: np.ndarray, most: float) -> np.ndarray:
            """The largest perturbed value of each set with such a mass, given that none exceeds ``most``."""
            return -np.logaddexp(-most, -log_mass - rng.gumbel(size=len(log_mass)))

        def branch(path: np.ndarray, steps: np.ndarray, begin: int, most: float) -> None:
            """Queue the sets that leave ``path`` at one of its steps from ``begin`` on, as far as they can be among the next."""
            before = np.cumsum(steps) - steps
            own = np.flatnonzero((before[begin:] > before[begin] + NEGLIGIBLE) & (steps[begin:] < -1e-12)) + begin
            values = bound(before[own] + np.log(-np.expm1(steps[own])), most)
            for i in np.argsort(-values)[:k + 1].tolist():
                heapq.heappush(queue, (-values[i], len(found), int(own[i]), (int(path[own[i]]),), path))

        path, value, begin, found = self._walk(words, rng), rng.gumbel(), 0, []
        while True:
            steps = log_p[path]
            found.append((path, float(steps.sum())))
            if begin < len(path):
                branch(path, steps, begin, value)
            if len(found) == k or not queue:
                break
            negative, _, step, used, old = heapq.heappop(queue)
            value = -negative
            state = int(np.searchsorted(first, used[0], side="right")) - 1
            others = np.array([e for e in range(first[state], first[state + 1]) if e not in used])
            p = np.exp(log_p[others])
            edge = int(rng.choice(others, p=p / p.sum()))
            if len(others) > 1:
                left = log_p[old[:step]].sum() + np.log(p[others != edge].sum())
                heapq.heappush(queue, (-bound(np.array([left]), value)[0], len(found), step, (*used, edge), old))
            done = int((onward[old[:step]] < 0).sum()) + 1  # words up to the one that this step is in
            after = words[done:] if onward[edge] < 0 else np.concatenate(([onward[edge]], words[done:]))
            path, begin = np.concatenate((old[:step], [edge], self._walk(after, rng))), step + 1
        # A segmentation is included if its perturbed value exceeds that of the first one left out.
        least = -queue[0][0] if queue else -np.inf
        included = lambda p: p - least if p - least < -30 else float(np.log(-np.expm1(-np.exp(p - least))))
        return [(self.segmenter.spell(self.piece[path]), p, included(p) if queue else 0.0) for path, p in found]


@cache
def _segmenter(model: bytes) -> Segmenter:
    return Segmenter(model)


def _content(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def sample_segmentations(docs: DataFrame, model_file: str, k: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Return ``doc_id, sample, pieces, log_prob, log_inclusion, restored`` for up to ``k`` distinct segmentations of each text.

    The random numbers depend on ``seed`` and the row's id only, so a task that runs again gives the same rows. A text
    with fewer than ``k`` segmentations gives all of them. ``restored`` tells whether the pieces decode to the text again. A null or empty text gives one without pieces. ``model_file`` is read
    where this function is called and its content sent to the tasks.
    """
    model, kind = _content(model_file), docs.schema["doc_id"].dataType
    names = ["doc_id", "sample", "pieces", "log_prob", "log_inclusion", "restored"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _segmenter(model)
        for batch in batches:
            sizes = np.cumsum(batch.column("size").to_numpy(zero_copy_only=False)) // PART_CHARS
            bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a):
                ids, texts = part.column("doc_id"), part.column("text").to_pylist()
                lattice = Lattice(own, texts)
                rows = [(at, i, *found) for at, (doc_id, words) in enumerate(zip(ids.to_pylist(), lattice.starts))
                        for i, found in enumerate(lattice.sample(words, k, zlib.crc32(f"{seed}:{doc_id}".encode())))]
                del lattice
                at, sample, pieces, *others = zip(*rows)
                sources = [(text or "").encode("utf-8", "replace") for text in texts]
                others.append([text == sources[i] for i, text in zip(at, own.decode_all(pieces))])
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, pieces)], dtype=np.int32), np.concatenate(pieces).astype(np.int32))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(at)), pa.array(sample, pa.int32()), lists, *map(pa.array, others)], names=names)

    return docs.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("size")).mapInArrow(
        encode, f"doc_id {kind.simpleString()}, sample int, pieces array<int>, log_prob double, log_inclusion double, restored boolean")


def decode_segmentations(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``text``, the text that its ``pieces`` spell. Null pieces give a null text."""
    model, encoded = _content(model_file), encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if p is None else _segmenter(model).decode(p) for p in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("text", StringType())]))


def document_segmentations(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Two segmentations of each text of ``documents``, by the model given or the one in the folder ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(read(spark, tables_dir, "documents"), model_file)
