"""Secrets in text: known patterns, and tokens that look random by a battery of tests.

The patterns find assigned passwords and keys, access key ids and long hexadecimal strings. For the rest, tokens of
at least 20 characters that mix letters and digits are tested:

* Their encoding is inferred (hexadecimal, base 32, base 36 or base 64), and a chi-squared test must not reject that its
  symbols are equally frequent.
* The serial correlation of neighbouring symbols must not differ from none.
* A p-value against ordinary names of the same encoding comes from the number of changes between capitals, small letters
  and digits, which are rarer in names, most of all in those of one case. In base 32 and base 36 it also comes from the
  letters: random tokens have more rare ones than words do.

Tokens of similar length form one family. In each family the Benjamini-Hochberg rule sets
the p-value up to which tokens are reported, so that at most a hundredth of the reported
ones are expected to be ordinary. Short tokens, which are more common and less certain, can't loosen the limit of long ones.
"""

from __future__ import annotations

from functools import reduce
from math import log2, sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, written
from ledgerline.llm.words import let, running

# What counts as a secret of each kind, and how many characters the given group must have.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
FALSE_DISCOVERIES = 0.01
#: Critical values of the gates, each passed by 999 of 1,000 random tokens.
NORMAL_LIMIT = 3.29
#: How often ordinary tokens of each encoding change character class.
CLASS_CHANGE_RATES = {16: 0.1, 32: 0.2, 36: 0.2, 64: 0.3}
#: Letters a to z in 1,000 letters of ordinary text, about the mean of English, French, German and Spanish.
LETTER_COUNTS = [87, 14, 34, 47, 144, 14, 17, 30, 68, 4, 6, 45, 28, 76, 60, 20, 6, 66, 74, 68, 40, 11, 11, 2, 8, 5]

_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_ENCODINGS = {r"^([0-9a-f]+|[0-9A-F]+)$": 16, "^[A-Z2-7]+$": 32, "^([a-z0-9]+|[A-Z0-9]+)$": 36}


def matches(text: Column, pattern: str) -> Column:
    """``start, end, found`` of each match from left to right, in code points with the end exclusive."""
    def placed(found: Column) -> Column:
        # A match ends after all text between matches and all matches so far; the piece after the last match is left over.
        lengths = F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size(found)), found, lambda piece, m: F.length(piece) + F.length(m))
        return F.zip_with(running(lengths, lambda x, y: x + y), found, lambda end, m: F.struct(
            (end - F.length(m)).alias("start"), end.alias("end"), m.alias("found")))

    nothing = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(nothing)


def _pattern_spans(text: Column) -> Column:
    """Spans of the known patterns by start, then in the order of ``KINDS``."""
    def of(order: int, kind: str) -> Column:
        pattern, group, least = KINDS[kind]
        long_enough = F.filter(matches(text, pattern), lambda m: F.length(F.regexp_extract(m["found"], pattern, group)) >= least)
        return F.transform(long_enough, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    return F.sort_array(F.concat(*[of(i, k) for i, k in enumerate(KINDS)]))


def _upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, by a logistic approximation."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _letter_rarity(token: Column) -> Column:
    """How much rarer a token's letters are than those of ordinary text, in standard errors."""
    shares = [c / sum(LETTER_COUNTS) for c in LETTER_COUNTS]
    mean = -sum(p * log2(p) for p in shares)
    deviation = sqrt(sum(p * (-log2(p) - mean) ** 2 for p in shares))
    excess = F.array(*[F.lit((-log2(p) - mean) / deviation) for p in shares])
    places = F.transform(F.split(F.regexp_replace(F.lower(token), "[^a-z]", ""), ""), lambda c: F.ascii(c) - 97)
    return let(places, lambda x: F.aggregate(x, F.lit(0.0), lambda a, i: a + F.get(excess, i)) / F.sqrt(F.size(x)))


def random_p_value(token: Column) -> Column:
    """The p-value of a token against ordinary names, or null if it is of one kind of character or fails a randomness test."""
    def tested(t: Column) -> Column:
        n = F.length(t).cast("double")
        symbols = reduce(lambda case, e: case.when(t.rlike(e[0]), e[1]), list(_ENCODINGS.items())[1:],
                         F.when(t.rlike(next(iter(_ENCODINGS))), 16)).otherwise(64)
        counts = F.transform(F.split(F.lit(_BASE64 + "_-"), ""), lambda s: n - F.length(F.replace(t, s, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
        # Normal approximation of the chi-squared statistic, whose variance is exact for few symbols per bin.
        chi = (symbols * squares / n - n - (symbols - 1)) / F.sqrt(2 * (symbols - 1) * (n - 1) / n)
        places = F.transform(F.split(t, ""), lambda c: F.instr(F.lit(_BASE64), c).cast("double"))
        serial = let(places, lambda x: let(F.aggregate(x, F.lit(0.0), lambda a, v: a + v) / n, lambda mean: (
            F.aggregate(F.transform(x, lambda v, i: F.coalesce((v - mean) * (F.get(x, i + 1) - mean), F.lit(0.0))),
                        F.lit(0.0), lambda a, v: a + v)
            / F.greatest(F.aggregate(x, F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean)), F.lit(1e-9)) * F.sqrt(n))))
        runs = F.length(reduce(lambda s, r: F.regexp_replace(s, *r), [("[a-z]+", "a"), ("[A-Z]+", "B"), ("[0-9]+", "0")], t)) - 1
        rate = reduce(lambda case, r: case.when(symbols == r[0], r[1]), CLASS_CHANGE_RATES.items(), F)
        changes = (runs - (n - 1) * rate) / F.sqrt((n - 1) * rate * (1 - rate))
        unlike_names = F.when(symbols.isin(32, 36), (changes + _letter_rarity(t)) / sqrt(2)).otherwise(changes)
        return F.when((chi < NORMAL_LIMIT) & (F.abs(serial) < NORMAL_LIMIT), _upper_tail(unlike_names))

    return F.when(token.rlike("[0-9]") & token.rlike("[A-Za-z]"), let(token, tested))


def _random_tokens(text: Column) -> Column:
    tested = F.transform(matches(text, TOKEN), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), random_p_value(m["found"]).alias("p")))
    return F.filter(tested, lambda m: m["p"].isNotNull())


def _apart(tokens: Column, spans: Column) -> Column:
    """The tokens that no span touches, by one pass over both in the order of their starts."""
    both = F.sort_array(F.concat(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("double").alias("p"))),
        F.transform(tokens, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["p"].alias("p")))))

    def free(rows: Column) -> Column:
        last_end = running(F.transform(rows, lambda r: F.when(r["p"].isNull(), r["end"]).otherwise(0)), F.greatest)
        next_start = F.reverse(running(F.reverse(F.transform(rows, lambda r: F.when(r["p"].isNull(), r["start"]).otherwise(2**31 - 1))), F.least))
        return let(F.struct(last_end.alias("before"), next_start.alias("after")), lambda near: F.filter(rows, lambda r, i: (
            r["p"].isNotNull() & (F.get(near["before"], i) <= r["start"]) & (F.get(near["after"], i) >= r["end"]))))

    return F.when((F.size(tokens) > 0) & (F.size(spans) > 0), let(both, free)).otherwise(tokens)


def _family(length: Column) -> Column:
    """Tokens whose lengths have the same power of two."""
    return F.floor(F.log2(length.cast("double"))).cast("int")


def _log_p(p: Column) -> Column:
    return F.floor(-10 * F.log10(p)).cast("int")


def discovery_limits(tokens: DataFrame, rate: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each family, the least tenth of ``-log10(p)`` to report, from rows ``length, p`` of all tokens.

    Only counts reach the driver: at most 200 for each of the 31 possible families.
    """
    counts = tokens.groupBy(_family(F.col("length")).alias("family"), _log_p(F.col("p")).alias("log_p")).count().collect()
    limits = {}
    for family in {r.family for r in counts}:
        own = sorted(((r.log_p, r["count"]) for r in counts if r.family == family), reverse=True)
        total, seen = sum(n for _, n in own), 0
        for log_p, n in own:
            seen += n
            if 10 ** (-log_p / 10) <= rate * seen / total:
                limits[family] = log_p
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, spans, pattern_spans`` for every row of ``docs(doc_id, text)``.

    Both are arrays of ``start, order, end, kind`` by start; positions are code points, and ends are exclusive.
    ``pattern_spans`` holds matches of the known patterns, and ``spans`` holds those and the kind ``random``: random-looking tokens
    that no pattern match touches. Null and empty texts have none. Repeated rows each get a row.
    """
    text = F.coalesce("text", F.lit(""))
    found = written(docs.select("doc_id", _pattern_spans(text).alias("pattern_spans"), _random_tokens(text).alias("tokens")),
                    "secret-spans")
    found = found.withColumn("tokens", _apart(F.col("tokens"), F.col("pattern_spans")))
    limits = discovery_limits(found.select(F.explode("tokens").alias("t")).select(
        (F.col("t.end") - F.col("t.start")).alias("length"), "t.p"))
    reported = lambda t: reduce(lambda any_of, x: any_of | ((_family(t["end"] - t["start"]) == x[0]) & (_log_p(t["p"]) >= x[1])),
                                limits.items(), F.lit(False))
    random = F.transform(F.filter("tokens", reported), lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(KINDS)).alias("order"), t["end"].alias("end"), F.lit("random").alias("kind")))
    return found.select("doc_id", F.sort_array(F.concat("pattern_spans", random)).alias("spans"), "pattern_spans")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts of each pattern, a digest of its spans, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
