"""Removal of repeated passages, against every window of every text. All texts are made up for the tests."""

import random

import pytest

from ledgerline.llm import repeated_passages
from ledgerline.llm.repeated_passages import remove_repeated_passages


def plain(rows, width):
    """Each row's removed spans and remaining bytes, by looking up all windows."""
    ids = [(i is None, i or 0) for i, _ in rows]
    texts = [(t or "").encode() for _, t in rows]
    first = {}
    for i, b in zip(ids, texts):
        for at in range(len(b) - width + 1):
            first[b[at:at + width]] = min(first.get(b[at:at + width], i), i)
    out = []
    for (doc_id, _), i, b in zip(rows, ids, texts):
        gone = {at + k for at in range(len(b) - width + 1) if first[b[at:at + width]] < i for k in range(width)}
        edges = sorted([a for a in gone if a - 1 not in gone] + [a + 1 for a in gone if a + 1 not in gone])
        out.append((doc_id, tuple(zip(edges[::2], edges[1::2])), bytes(x for at, x in enumerate(b) if at not in gone)))
    return sorted(out, key=repr)


def found(df, width):
    return sorted(((r.doc_id, tuple((s.start, s.stop) for s in r.removed), bytes(r.kept))
                   for r in remove_repeated_passages(df, width).collect()), key=repr)


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdeéü") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.mark.parametrize("width", [32, 50, 83])
def test_spans_equal_those_of_all_windows(spark, monkeypatch, width):
    # Small parts, so that texts cross their borders and repeats are found both inside a task and in buckets.
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 700)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 5000)
    rng = random.Random(width)
    shared = [sentence(rng, n) for n in (6, 9, 12, 30, 80)] + ["=" * 70, "ab" * 60, " " * 49, "x" * 50]
    texts = [None, "", "short", "é" * 40, "x" * 49, "x" * 2000, shared[4]] + [
        " ".join(rng.choice(shared)[rng.randint(0, 9):] if rng.random() < 0.4 else sentence(rng, 7) for _ in range(rng.randint(1, 9)))
        for _ in range(60)]
    rows = list(enumerate(texts + texts[5:20]))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "tag", 1) for i, t in rows], "doc_id long, text string, place string, found int").repartition(5)
    assert found(df, width) == plain(rows, width)


def test_repeated_and_missing_ids(spark):
    a, b, c = (sentence(random.Random(s), 30) for s in (1, 2, 3))
    rows = [(5, a), (5, a), (5, b + a), (None, a), (None, c), (None, c), (7, b), (9, c[:60] + b[-60:])]
    assert found(spark.createDataFrame(rows, "doc_id long, text string"), 50) == plain(rows, 50)


def test_empty_table_and_width(spark):
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert remove_repeated_passages(empty).collect() == []
    assert remove_repeated_passages(empty).schema["doc_id"].dataType.simpleString() == "int"
    with pytest.raises(ValueError, match="width"):
        remove_repeated_passages(empty, 20)
