"""Words and word shingles of a text as Spark columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A shingle is a window of consecutive words,
held as a 64-bit hash. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row however often ``body`` refers to it.

    Without this, Spark may copy the expression into a lambda and compute it again for each element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def window_hashes(tokens: Column, width: int = SHINGLE_WORDS) -> Column:
    """One hash for each window of ``width`` consecutive words; none if there are fewer words."""
    return let(tokens, lambda w: F.when(
        F.size(w) >= width,
        F.transform(F.sequence(F.lit(0), F.size(w) - width),
                    lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])),
    ).otherwise(F.array().cast("array<bigint>")))


def shingle_set(tokens: Column, width: int = SHINGLE_WORDS) -> Column:
    """Distinct shingles, ascending. Fewer words than ``width`` make one shingle; no words make none."""
    return let(tokens, lambda w: F.sort_array(F.array_distinct(
        F.when((F.size(w) > 0) & (F.size(w) < width), F.array(F.xxhash64(w))).otherwise(window_hashes(w, width)))))


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 128) -> Column:
    """``combine`` of the first 1, 2, ... elements of an array, for an associative ``combine`` such as a sum or a maximum.

    Spark copies a growing array at every step that adds to it, so blocks are run through on their own and then carried on from each other.
    """
    def scanned(part: Column) -> Column:
        first = F.slice(part, 1, 1)
        return F.aggregate(F.slice(part, F.lit(2), F.greatest(F.size(part) - 1, F.lit(0))), first,
                           lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v))))

    def joined(blocks: Column) -> Column:
        ends = scanned(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return let(ends, lambda e: F.flatten(F.transform(blocks, lambda b, i: F.when(i == 0, b).otherwise(
            F.transform(b, lambda v: combine(F.get(e, i - 1), v))))))

    def cut(v: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(v), F.lit(block))
        return let(F.transform(starts, lambda at: scanned(F.slice(v, at, F.lit(block)))), joined)

    return let(values, lambda v: F.when(F.size(v) > 0, cut(v)).otherwise(v))
