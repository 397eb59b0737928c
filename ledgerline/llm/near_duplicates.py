"""Groups of documents with nearly the same words, found through shared MinHash signature coordinates.

A document is the set of its distinct five-word shingles. Two documents are
linked when at least 85 of 100 shingles of their union are in both; a group is
all that links connect. The steps:

1. Each set gets a one-permutation MinHash signature: hashes fall into 32 bins by
   their leading bits, and the least hash of a bin is one coordinate. Documents
   with equal sets form a class, and one member stands for the class from then on.
2. Classes are posted under each coordinate value. Values that only one class
   has are skipped, as are classes left with too few shared values to reach the
   match threshold. Of the rest, only the rarest values are posted: two
   signatures that match often enough must share one of those.
3. In each posting list, all classes are compared with the most typical one. That
   joins large groups of copies without comparing all their pairs.
4. Classes that share a posting list but are still in different groups are compared
   with each other where they share one of their rarest shingles, and only if enough
   shingles are left after that one. So a large group of loosely similar texts does
   not give all its pairs.

Every comparison is made on full shingle sets. Signatures can miss a link only
when two sets linked at 0.85 match in under 55 of 100 coordinates, which has a
chance of about one in a hundred thousand at the threshold itself and less above it.
For links from 0.8, 45 of 100 are enough, which misses about one in 15,000 at the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import pinned, read, written
from ledgerline.llm.words import let, lower_ascii, shingle_set, words
from ledgerline.operators.components import connected_components

PERCENT = 85
MATCH_PERCENT = 55
BIN_BITS = 5


def signature(shingles: Column) -> Column:
    """The least hash of each bin of an ascending array of distinct hashes; empty bins give nothing."""
    bin_of = lambda x: F.shiftright(x, 64 - BIN_BITS)
    return let(shingles, lambda s: F.filter(s, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(s, i - 1)))))


def _shingles() -> Column:
    return shingle_set(words(lower_ascii(F.col("text"))))


def _profiles(docs: DataFrame) -> DataFrame:
    sets = docs.select("doc_id", let(_shingles(), lambda s: F.struct(
        F.size(s).cast("long").alias("n"), F.xxhash64(s).alias("k1"), F.hash(s).alias("k2"),
        signature(s).alias("signature"))).alias("p"))
    return written(sets.select("doc_id", "p.*"), "shingle-profiles")


def _match_percent(percent: int) -> int:
    """How many of 100 coordinates must match for a link of this similarity: two fewer for each point below ``PERCENT``."""
    return MATCH_PERCENT - 2 * max(PERCENT - percent, 0)


def _posted(classes: DataFrame, percent: int) -> DataFrame:
    """``node, n, rare, value``: the classes that can match another, under their rarest shared values."""
    posts = classes.select("node", "n", F.size("signature").alias("m"), F.explode("signature").alias("value"))
    counts = posts.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    shared = (posts.join(counts, "value").groupBy("node", "n", "m")
              .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("shared")))  # at most one per bin
    need = F.ceil(F.col("m") * _match_percent(percent) / 100).cast("int")
    return (shared.where(F.size("shared") >= need)
            .select("node", "n", (F.col("m") - F.size("shared")).alias("rare"),
                    F.explode(F.slice("shared", F.lit(1), F.size("shared") - need + 1)).alias("s"))
            .select("node", "n", "rare", F.col("s.value").alias("value")))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    return both.select("a", "b", common.alias("i"), (F.size("sa") + F.size("sb")).alias("t")).where(
        100 * F.col("i") >= percent * (F.col("t") - F.col("i"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = PERCENT) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the least id that links reach from the document, its own included, and
    ``kept`` marks the document of that id. ``percent`` is the least similarity of a link, 80 or more.
    Texts without words have no shingles and no links. Repeated rows of one id are copies with the same
    ``component_id``, so each is marked as kept. A row with a null id takes its group's id, or null if
    no member has one. Other columns are ignored. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    profiles = _profiles(docs)
    key = ["n", "k1", "k2"]
    members = profiles.where("n > 0").groupBy(*key).agg(F.min("doc_id").alias("node"))
    classes = (profiles.select(F.col("doc_id").alias("node"), "n", "signature")
               .join(members.select("node"), "node", "left_semi").dropDuplicates(["node"]))
    posts = pinned(_posted(classes, percent))

    wanted = posts.select(F.col("node").alias("doc_id")).distinct()
    sets = written(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                   .select(F.col("doc_id").alias("node"), _shingles().alias("shingles")), "shingle-sets")
    near_size = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)

    typical = posts.groupBy("value").agg(F.min(F.struct("rare", "node", "n")).alias("p"))
    stars = (posts.join(typical, "value").where((F.col("node") != F.col("p.node")) & near_size("n", F.col("p.n")))
             .select(F.col("node").alias("a"), F.col("p.node").alias("b")).distinct())
    links = pinned(_links(stars, sets, percent))
    first = pinned(connected_components(links))

    second = pinned(_links(_across(posts, first, sets, percent), sets, percent))
    groups = connected_components(links.union(second)) if second.take(1) else first
    return (profiles.join(members, key, "left")
            .join(groups.select("node", "component"), "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _across(posts: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of different groups that may be linked, among classes whose posting lists span groups."""
    placed = posts.join(groups, "node", "left").select(
        "node", "n", "value", F.coalesce("component", "node").alias("component"))
    mixed = (placed.groupBy("value").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo <> hi").select("value"))
    open_nodes = placed.join(mixed, "value", "left_semi").select("node", "component").distinct()
    spread = sets.join(open_nodes, "node").select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = spread.groupBy("shingle").agg(F.count("*").alias("df"))
    # Each set in one common order, the rarest shingles first, and of that as many as two linked sets can't both miss.
    ordered = (spread.join(counts, "shingle").groupBy("node", "component", "n")
               .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("s")))
    first = F.slice("s", F.lit(1), F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
    side = pinned(ordered.select("node", "component", "n", F.posexplode(first).alias("at", "s"))
                  .where("s.df > 1").select("node", "component", "n", "at", F.col("s.shingle").alias("shingle")))
    a, b = (side.select("shingle", F.col("node").alias(x), F.col("component").alias(f"g{x}"), F.col("n").alias(f"n{x}"),
                        (F.col("n") - F.col("at")).alias(f"left{x}")) for x in "ab")
    # If this is the first shingle that both have, no more than what is left from here on can be common.
    enough = (100 + percent) * F.least("lefta", "leftb") >= percent * (F.col("na") + F.col("nb"))
    return a.join(b, "shingle").where((F.col("a") < F.col("b")) & (F.col("ga") != F.col("gb")) & enough).select("a", "b").distinct()


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))
