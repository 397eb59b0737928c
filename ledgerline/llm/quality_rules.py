"""Document quality by fixed limits and a learned list of interpretable rules.

The rules come from sequential covering. A rule is a conjunction of thresholds on text
statistics that marks low quality. Each rule is grown condition by condition on two thirds of the
labelled rows that earlier rules leave over, pruned on the other third, and accepted only if it is
precise there. The list becomes one ordered ``CASE`` expression: the first rule that holds rejects.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.llm.words import SHINGLE_WORDS, let, window_hashes, words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_TRAINING_ROWS = 10_000
MAX_RULES = 8
MAX_CONDITIONS = 4
MIN_COVER = 8
MIN_PRECISION = 0.85

STATISTICS = ("n_words", "word_chars", "n_repeat_words", "n_symbols", "n_capitals", "n_marks", "n_dup_lines")

# What the rules may refer to: counts of a text, per word, per character or per line.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


def repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of five words that the text has twice or more."""
    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = let(placed, lambda p: F.transform(F.filter(p, lambda x, i: (
            (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"]))), lambda x: x["i"]))
        return let(F.sort_array(again), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(SHINGLE_WORDS)),
                                                 F.lit(SHINGLE_WORDS))), F.lit(0), lambda a, x: a + x))

    return let(window_hashes(tokens), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, characters, ""))).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of its ``text``; a null text counts as empty. Columns with the names of the counts are replaced."""
    docs = docs.drop(*STATISTICS)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.withColumns({
        "__counts": counts, "n_symbols": _count(text, r"[#*$%&|<>]+"), "n_capitals": _count(text, "[A-Z]+"),
        "n_marks": _count(text, "[!?]+"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).select("*", "__counts.*").drop("__counts")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def holds(self, row: dict) -> bool:
        return row[self.feature] > self.limit if self.above else row[self.feature] <= self.limit

    def column(self) -> Column:
        return F.col(self.feature) > self.limit if self.above else F.col(self.feature) <= self.limit


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: list[dict]) -> list[dict]:
    return [r for r in rows if all(c.holds(r) for c in rule)]


def _precision(rows: list[dict]) -> float:
    return sum(r["bad"] for r in rows) / len(rows) if rows else 0.0


def _best_condition(rows: list[dict]) -> tuple[float, Condition | None]:
    """The threshold with the most information gained about the bad rows that it still covers."""
    bad = sum(r["bad"] for r in rows)
    base, best = math.log2(max(bad, 1) / len(rows)), (0.0, None)
    for feature in FEATURES:
        order = sorted((r[feature], r["bad"]) for r in rows)
        seen = seen_bad = 0
        for (value, is_bad), (following, _) in zip(order, order[1:]):
            seen, seen_bad = seen + 1, seen_bad + is_bad
            if value == following:
                continue
            for above, n, p in ((False, seen, seen_bad), (True, len(rows) - seen, bad - seen_bad)):
                gain = p * (math.log2(p / n) - base) if p else 0.0
                if gain > best[0] and n >= MIN_COVER:
                    best = gain, Condition(feature, above, (value + following) / 2)
    return best


def learn_rules(rows: list[dict]) -> list[Rule]:
    """An ordered list of rules for rows with a number for each feature and ``bad`` 0 or 1."""
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and sum(r["bad"] for r in rows) >= MIN_COVER:
        grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule: Rule = ()
        inside = grow
        while len(rule) < MAX_CONDITIONS and _precision(inside) < 1.0:
            _, condition = _best_condition(inside)
            if condition is None:
                break
            rule += (condition,)
            inside = _covered((condition,), inside)

        def worth(r: Rule) -> int:
            found = _covered(r, prune)
            return sum(2 * x["bad"] - 1 for x in found)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        if not rule or len(_covered(rule, prune)) < MIN_COVER / 2 or _precision(_covered(rule, prune)) < MIN_PRECISION:
            break
        rules.append(rule)
        rows = [r for r in rows if not all(c.holds(r) for c in rule)]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True to keep a document: no rule of the ordered list holds."""
    if not rules:
        return F.lit(True)
    first, *rest = [reduce(Column.__and__, (c.column() for c in rule)) for rule in rules]
    return reduce(lambda case, rule: case.when(rule, False), rest, F.when(first, False)).otherwise(True)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> list[Rule]:
    """Rules learned from the statistics of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id, text``, and ``labels`` has ``doc_id, quality`` with 0 for low quality. Null labels
    are left out. Without enough documents of low quality the list is empty.
    """
    sample = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows))
    # The sample is broadcast: max_rows bounds its size.
    rows = (text_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
            .select("doc_id", *[F.expr(e).alias(name) for name, e in FEATURES.items()],
                    (F.col("quality") == 0).cast("int").alias("bad")))
    return learn_rules([r.asDict() for r in sorted(rows.collect(), key=lambda r: (r.doc_id, r.bad))])


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with its statistics, ``base_failed`` and ``kept``, which replace columns with their names.

    A text fails the fixed limits if it has fewer than 10 words, so also if it is null or empty, or if
    more than 20 of 100 words are in repeated windows. Other texts are kept unless a rule holds.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (text_statistics(docs).withColumns({**{name: F.expr(e) for name, e in FEATURES.items()}, "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for each row of ``documents``, by rules learned from ``labels``."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(docs, fit_quality_rules(docs, read(spark, tables_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
