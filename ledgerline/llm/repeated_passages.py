"""Removes passages that an earlier document already has, down to the byte.

A window is any string of ``width`` bytes in a text. To find the windows that several documents have, their suffixes
are radix sorted from the most significant digit on, but only as deep as a window is long, and only where groups still
hold several documents:

1. Each window is filed under one of its 16-byte strings: that with the least hash, so equal windows agree on it
   wherever they lie. Neighbouring windows mostly share that string and make one entry: document, place, number of
   windows and a hash of their surroundings. There is one entry for about 19 bytes of text.
2. Entries go to buckets by the leading bits of their string's hash. In a bucket, strings that only one
   document has are done. Entries with equal surroundings are equal windows: all but the least document lose them.
3. Where surroundings differ, their bytes are fetched, and the windows are sorted in full depth.

The tasks that file windows already resolve repeats among their own documents, so a passage that most
documents share reaches its bucket once from each task. Hashes stand for strings: of 64 bits, and 112 with the surroundings.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, written

WIDTH = 50
#: Bytes of the string that a window is filed under.
DIGIT = 16
#: Text bytes hashed at once, text bytes filed before a task hands over its entries, and text bytes for each bucket.
PART_BYTES, BLOCK_BYTES, BUCKET_BYTES = 1 << 17, 1 << 25, 6 << 20
_BASE, _FOLD = 0x100000001B3, 0x9E3779B97F4A7C15
_PLACE_BITS, _COUNT_BITS = 32, 8
_NO_ID = (1 << 63) - 1


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """The places where any of the columns differs from the place before, the first included."""
    new = np.ones(len(columns[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(_FOLD)
    return h ^ (h >> np.uint64(29))


def _digit_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of each string of ``DIGIT`` bytes; those of one repeated byte have the highest bit, all others not."""
    single = text.astype(np.uint64) + np.uint64(1)
    h, power, size, ones = single, _BASE, 1, 1
    while size < DIGIT:
        h = h[:-size] * np.uint64(power) + h[size:]
        ones = (ones * power + ones) % (1 << 64)
        power, size = power * power % (1 << 64), 2 * size
    repeated = h == single[:len(h)] * np.uint64(ones)
    return _mixed(h) >> np.uint64(1) | repeated.astype(np.uint64) << np.uint64(63)


def _window_hashes(digits: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    h = np.zeros(len(starts), dtype=np.uint64)
    for step in [*range(0, width - DIGIT, DIGIT), width - DIGIT]:
        h = _mixed(h * np.uint64(_FOLD) + digits[starts + step])
    return h


def _entries(text: np.ndarray, left: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, string hash and surroundings hash of each entry. ``left`` counts the bytes to a document's end."""
    digits, span = _digit_hashes(text), width - DIGIT + 1
    least, size = digits, 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    starts = np.flatnonzero(left[:len(least)] >= width)
    own = least[starts]
    first = _firsts(own, starts - np.arange(len(starts)))
    # Long runs with one string, as in periodic text, are cut so that the surroundings stay short.
    counts = np.diff(np.append(first, len(starts)))
    pieces = -(-counts // span)
    begin = np.repeat(first, pieces) + span * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    count = np.minimum(np.repeat(first + counts, pieces) - begin, span)
    a, b = starts[begin], starts[begin + count - 1]
    around = _window_hashes(digits, a, width) * np.uint64(3) + _window_hashes(digits, b, width) + count.astype(np.uint64)
    # The least hashes are all small ones: mixed again, they spread over all buckets.
    return a, count, _mixed(own[begin] * np.uint64(_FOLD)), _mixed(around) >> np.uint64(16)


def _packed(rows: np.ndarray) -> bytes:
    """Rows of 64-bit numbers as bytes, equal places of the numbers side by side, which compresses well."""
    return np.ascontiguousarray(rows).view(np.uint8).reshape(*rows.shape, 8).transpose(0, 2, 1).tobytes()


def _unpacked(data: Iterable[bytes], n: int) -> np.ndarray:
    parts = [np.frombuffer(d, dtype=np.uint8).reshape(n, 8, -1).transpose(0, 2, 1) for d in data]
    return np.concatenate([np.ascontiguousarray(p).view(np.uint64)[..., 0] for p in parts], axis=1)


def _sorted_groups(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries (string, surroundings, document, place) in that order, and the least document with equal surroundings for each."""
    order = np.argsort(rows[0])
    same = np.diff(rows[0, order]) == 0
    tied = np.append(same, False) | np.append(False, same) if len(order) else np.empty(0, dtype=bool)
    among = rows[:, order[tied]]
    order[tied] = order[tied][np.lexsort((among[2], among[1], among[0]))]
    rows = rows[:, order]
    first = _firsts(rows[0], rows[1])
    return rows, np.repeat(rows[2, first], np.diff(np.append(first, rows.shape[1])))


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values side by side, and the place where each ends."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], dtype=kind, count=column.offset + len(column) + 1)[column.offset:].astype(np.int64)
    data = column.buffers()[2]
    text = np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]] if data is not None and data.size else np.empty(0, dtype=np.uint8)
    return text, bounds[1:] - bounds[0]


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.uint64)


def _file(buckets: int, width: int, part_bytes: int, block_bytes: int):
    """Task code: ``doc, tag, text`` to the entries of each bucket, and those that other documents of this task already repeat."""
    bounds = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)

    def handed_over(parts: list[np.ndarray]) -> pa.RecordBatch:
        rows, least = _sorted_groups(np.concatenate(parts, axis=1))
        columns = [pa.array([_packed(p) for p in np.split(kept, np.searchsorted(kept[0], bounds), axis=1)], pa.binary())
                   for kept in (rows[:, rows[2] == least], rows[:, rows[2] > least])]
        return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), *columns], names=["bucket", "entries", "repeats"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            text, ends = _values(batch.column("text"))
            starts, doc, tag = np.append(0, ends[:-1]), _numbers(batch.column("doc")), _numbers(batch.column("tag"))
            for begin in range(0, len(text), part_bytes):
                piece = text[begin:begin + part_bytes + width - 1]
                if len(piece) < width:
                    break
                stop = begin + len(piece)
                row = np.repeat(np.arange(len(ends)), np.diff(np.clip(np.append(0, ends), begin, stop)))
                first, count, string, around = _entries(piece, ends[row] - np.arange(begin, stop), width)
                own = row[first]
                place = tag[own] << np.uint64(_COUNT_BITS) | count.astype(np.uint64)
                place = place << np.uint64(_PLACE_BITS) | (first + begin - starts[own]).astype(np.uint64)
                parts.append(np.stack((string, around, doc[own], place)))
                size += len(piece)
                if size >= block_bytes:
                    yield handed_over(parts)
                    parts, size = [], 0
        if parts:
            yield handed_over(parts)

    return run


def _found(doc: np.ndarray, place: np.ndarray, string: np.ndarray | None = None) -> pa.Table:
    """Windows that are repeats, or with ``string`` those whose surroundings have to be compared."""
    strings = pa.nulls(len(doc), pa.int64()) if string is None else pa.array(string.view(np.int64))
    return pa.table({"doc": pa.array(doc.view(np.int64)), "place": pa.array(place.view(np.int64)), "string": strings})


def _match(bucket: pa.Table) -> pa.Table:
    """One bucket's entries: the repeats among them, and those that share a string but not their surroundings."""
    repeats = _unpacked(bucket.column("repeats").to_pylist(), 4)
    rows, least = _sorted_groups(_unpacked(bucket.column("entries").to_pylist(), 4))
    first = _firsts(rows[0])
    several = np.minimum.reduceat(least, first) < np.maximum.reduceat(least, first) if len(first) else np.empty(0, dtype=bool)
    own = rows[2] == least
    differ = own & np.repeat(several, np.diff(np.append(first, rows.shape[1])))
    return pa.concat_tables([_found(repeats[2], repeats[3]), _found(rows[2, ~own], rows[3, ~own]),
                             _found(rows[2, differ], rows[3, differ], rows[0, differ])])


def _count(place: np.ndarray) -> np.ndarray:
    return (place >> np.uint64(_PLACE_BITS)).astype(np.int64) & ((1 << _COUNT_BITS) - 1)


def _start(place: np.ndarray) -> np.ndarray:
    return (place & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``begin[i], begin[i] + 1, ...`` of each range, side by side."""
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def _surroundings(buckets: int, width: int):
    """Task code: ``doc, text, found`` to the bytes around each entry, by the bucket of its string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, ends = _values(batch.column("text"))
            found = batch.column("found")
            row = np.repeat(np.arange(len(ends)), found.value_lengths().to_numpy(zero_copy_only=False))
            place, string = (_numbers(found.flatten().field(c)) for c in ("place", "string"))
            bucket = np.searchsorted(np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64), string, side="right")
            order = np.argsort(bucket, kind="stable")
            row, place, bucket = row[order], place[order], bucket[order]
            used, first = np.unique(bucket, return_index=True)
            begin, size = np.append(0, ends[:-1])[row] + _start(place), _count(place) + width - 1
            entries, around = np.stack((_numbers(batch.column("doc"))[row], place)), text[_ranges(begin, size)]
            yield pa.RecordBatch.from_arrays([
                pa.array(used, pa.int32()), pa.array([_packed(e) for e in np.split(entries, first[1:], axis=1)], pa.binary()),
                pa.array([a.tobytes() for a in np.split(around, np.cumsum(size)[first[1:] - 1])], pa.binary())],
                names=["bucket", "entries", "around"])

    return run


def _compare(width: int):
    """Task code: one bucket's surroundings to the windows in them that an earlier document has."""

    def run(bucket: pa.Table) -> pa.Table:
        doc, place = _unpacked(bucket.column("entries").to_pylist(), 2)
        digits = _digit_hashes(np.frombuffer(b"".join(bucket.column("around").to_pylist()), dtype=np.uint8))
        count = _count(place)
        size = count + width - 1
        windows = _window_hashes(digits, _ranges(np.cumsum(size) - size, count), width)
        own = np.repeat(doc, count)
        order = np.lexsort((own, windows))
        first = _firsts(windows[order])
        least = np.empty_like(own)
        least[order] = np.repeat(own[order[first]], np.diff(np.append(first, len(order))))
        # Neighbouring windows of an entry make one row.
        repeat, entry = np.flatnonzero(own > least), np.repeat(np.arange(len(doc)), count)
        begin = _firsts(repeat - np.arange(len(repeat)), entry[repeat])
        at, run_length = repeat[begin], np.diff(np.append(begin, len(repeat))).astype(np.uint64)
        inside = (at - (np.cumsum(count) - count)[entry[at]]).astype(np.uint64)
        tag = place[entry[at]] >> np.uint64(_PLACE_BITS + _COUNT_BITS)
        start = _start(place[entry[at]]).astype(np.uint64) + inside
        return _found(own[at], (tag << np.uint64(_COUNT_BITS) | run_length) << np.uint64(_PLACE_BITS) | start).drop(["string"])

    return run


def _without(width: int):
    """Task code: ``doc, text, found`` to each text's removed spans and what is left of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, ends = _values(batch.column("text"))
            found = batch.column("found")
            starts, place = np.append(0, ends[:-1]), _numbers(found.flatten())
            row = np.repeat(np.arange(len(ends)), found.value_lengths().to_numpy(zero_copy_only=False))
            begin = starts[row] + _start(place)
            order = np.lexsort((begin, row))
            row, begin, end = row[order], begin[order], (begin + _count(place) + width - 1)[order]
            # Windows that overlap or touch make one span; those of different documents never do.
            reach = np.maximum.accumulate(end)
            first = np.flatnonzero(np.append(True, (begin[1:] > reach[:-1]) | (row[1:] != row[:-1]))[:len(row)])
            owner, opens, closes = row[first], begin[first], reach[np.append(first[1:], len(row))[:len(first)] - 1]
            bounds = pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=len(ends)))), pa.int32())
            spans = pa.StructArray.from_arrays([pa.array(opens - starts[owner]), pa.array(closes - starts[owner])], names=["start", "stop"])
            edges = np.diff(np.concatenate(([0], np.stack((opens, closes), axis=1).ravel(), [len(text)])))
            rest = text[np.repeat(np.arange(len(edges)) % 2 == 0, edges)]
            lost = np.cumsum(np.bincount(owner, weights=closes - opens, minlength=len(ends))).astype(np.int64)
            left = pa.BinaryArray.from_buffers(pa.binary(), len(ends), [
                None, pa.py_buffer(np.append(0, ends - lost).astype(np.int32)), pa.py_buffer(rest)])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.ListArray.from_arrays(bounds, spans), left], names=["doc", "removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Return ``doc_id, removed, kept`` for every row of ``docs``.

    ``removed`` lists the spans of bytes (``start``, and ``stop`` after the last byte) that lie in a string of ``width``
    bytes that also occurs in a document with a smaller id, and ``kept`` is the rest of the text in UTF-8. All strings are
    those of the given texts, so the result does not depend on an order of removal. A cut may go through a character.

    Ids are whole numbers. Rows with one id never take from each other, and a null id counts as larger than all others.
    A null text is empty. Other columns are ignored. An empty table gives no rows. ``width`` is 32 to 256.
    """
    if not 2 * DIGIT <= width <= 256:
        raise ValueError("width must be from 32 to 256 bytes")
    # Where ids repeat, a tag tells the texts under one id apart.
    texts_of_id = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"))
    tag = F.xxhash64("text").bitwiseAND(0xFFFFFF) if texts_of_id.where("a <> b").take(1) else F.lit(0).cast("long")
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
                        tag.alias("tag"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(total / BUCKET_BYTES) or 1
    entries = texts.mapInArrow(_file(buckets, width, PART_BYTES, BLOCK_BYTES), "bucket int, entries binary, repeats binary")
    found = written(entries.groupBy("bucket").applyInArrow(_match, "doc long, place long, string long"), "repeated-windows")

    tag = F.shiftrightunsigned("place", _PLACE_BITS + _COUNT_BITS).alias("tag")
    open_entries = found.where("string IS NOT NULL").groupBy("doc", tag).agg(F.collect_list(F.struct("place", "string")).alias("found"))
    around = (texts.join(open_entries, ["doc", "tag"]).select("doc", "text", "found")
              .mapInArrow(_surroundings(buckets, width), "bucket int, entries binary, around binary"))
    compared = around.groupBy("bucket").applyInArrow(_compare(width), "doc long, place long")
    repeats = found.where("string IS NULL").select("doc", "place").union(compared)
    of_document = repeats.groupBy("doc", tag).agg(F.collect_list("place").alias("found"))
    return (texts.join(of_document, ["doc", "tag"], "left")
            .select("doc", "text", F.coalesce("found", F.array().cast("array<long>")).alias("found"))
            .mapInArrow(_without(width), "doc long, removed array<struct<start: long, stop: long>>, kept binary")
            .select(F.when(F.col("doc") != _NO_ID, F.col("doc")).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "removed", "kept"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text of ``documents`` loses to earlier ones: bytes, removed bytes and spans, and a digest of the rest."""
    rest = remove_repeated_passages(read(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return rest.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
