"""Ranked search, against scores of all pairs. All texts are made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from ledgerline.llm import lexical_search
from ledgerline.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top):
    """Every item's best documents by the score of every pair."""
    docs = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    out = []
    for i, own in wanted.items():
        scores = []
        for d, c in docs:
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own & c.keys())
            if score:
                scores.append((-score, d is None, d))
        out += [(i, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1)]
    return sorted(out, key=repr)


def found(docs, items, top):
    return sorted((tuple(r) for r in best_documents(docs, items, top).collect()), key=repr)


def texts(rng, n, vocabulary):
    return [" ".join(rng.choice(vocabulary) + rng.choice(["", ".", ",", "\n", "-"]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("block_items", [256, 5])
def test_ranks_and_scores_equal_those_of_all_pairs(spark, monkeypatch, block_items):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block_items)
    rng = random.Random(block_items)
    vocabularies = [["".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(60)]
                    for letters in ("abcDE", "éüßxy", "中文字0123")]
    docs = [t for v in vocabularies for t in texts(rng, 150, v)]
    docs = list(enumerate(docs + docs[:40] + [None, "", "?!", "a" * 9000 + " B b"]))
    items = [(i, t) for i, t in enumerate(t for v in vocabularies for t in texts(rng, 7, v))] + [(3, "abc b"), (90, None), (91, "b B"), (92, "zzzz")]
    left = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item int").repartition(4)
    right = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc int")
    assert found(left, right, 6) == plain(docs, items, 6)


def test_missing_and_repeated_ids(spark):
    docs = [(1, "red fox"), (1, "red fox"), (None, "red fox"), (4, "blue"), (5, "red")]
    items = [("x", "fox red"), (None, "blue"), ("x", "blue")]
    left, right = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string")
    assert found(left, right, 4) == plain(docs, items, 4)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert found(docs, items.limit(0), 5) == found(docs.limit(0), items, 5) == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "_PIECE", 7)
    text = "Ab cde, fghijklmnopq é中x 0-1" * 5
    assert [t.decode() for t in lexical_search.terms(text.encode())] == terms(text)
