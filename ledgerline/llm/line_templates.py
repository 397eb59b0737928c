"""Removal of lines that recur across unrelated documents, such as licence notices and navigation text.

Lines are parsed by a tree of fixed depth, as log messages are: first by the number of
tokens, then by the leading tokens. Runs of digits stand for any number. In long lines the last
quarter of the tokens is a variable field, as long as ``MIN_FIXED_TOKENS`` tokens before it identify the line. So
notices that differ in a date, a version or a closing name share one template, and short lines must recur whole.

A template is boilerplate when at least ``MIN_CONTEXTS`` unrelated texts have it. To count these, texts are
taken in a fixed order, and one is unrelated to those before it if at least an eighth of it is lines of which
neither the opening nor the closing words were seen before. So a group of copies counts about once, however large it is,
and its own lines stay for the removal of near duplicates to judge; and other boilerplate in a text, however long
its lines are, doesn't hide what is new in it.

About one in 40 edited copies looks new by chance. So unrelated texts must also be a twentieth of all different texts that
have the template; exact copies are one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, written
from ledgerline.llm.words import let

MIN_TOKENS, MIN_FIXED_TOKENS = 4, 12
MIN_CONTEXTS = 3
#: The least part of a text that must be new, and of a template's texts that must be unrelated, as one in so many.
NEW_PART, UNRELATED_PART = 8, 20


def _masked(line: Column) -> Column:
    return F.regexp_replace(F.btrim(line), "[0-9]+", "0")


def _tokens(masked: Column) -> Column:
    return F.length(masked) - F.length(F.replace(masked, F.lit(" "), F.lit(""))) + 1


def _first(masked: Column, n: Column) -> Column:
    """The first ``n`` tokens, or the last ones if ``n`` is negative."""
    return F.call_function("substring_index", masked, F.lit(" "), n.cast("int"))


def _key(masked: Column, n: Column) -> Column:
    return F.when(n >= MIN_TOKENS, F.xxhash64(n, _first(masked, F.greatest(F.ceil(n * 0.75), F.lit(MIN_FIXED_TOKENS)))))


def template_key(line: Column) -> Column:
    """The hash of a line's path in the tree, or null for a line of fewer than ``MIN_TOKENS`` tokens."""
    return let(_masked(line), lambda m: let(_tokens(m), lambda n: _key(m, n)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _parsed_lines(text: Column) -> Column:
    """``at, size, key, opening, closing`` of each line that is not empty; the last three are hashes."""
    def parsed(line: Column, at: Column) -> Column:
        def of(m: Column, n: Column) -> Column:
            width = F.when(n >= 16, 8).when(n >= 8, 4).otherwise(F.greatest(F.floor(n / 2), F.lit(1)))
            return F.struct(at.alias("at"), F.length(line).alias("size"), _key(m, n).alias("key"),
                            F.xxhash64(_first(m, width)).alias("opening"), F.xxhash64(_first(m, -width)).alias("closing"))
        return let(_masked(line), lambda m: let(_tokens(m), lambda n: of(m, n)))

    return F.filter(F.transform(_lines(text), parsed), lambda x: x["size"] > 0)


def _unrelated_texts(lines: DataFrame) -> DataFrame:
    """The ``text`` of each text with enough new lines, from one row ``text, chars, size, opening, closing`` for each line."""
    ends = lines.select("text", "chars", "size", F.posexplode(F.array("opening", "closing")).alias("end", "words"))
    first = (ends.groupBy("end", "words", "text", "chars").agg(F.sum("size").alias("size"))
             .groupBy("end", "words").agg(F.min(F.struct("text", "chars", "size")).alias("f")).select("end", "f.*"))
    new = lambda end: F.sum(F.when(F.col("end") == end, F.col("size")).otherwise(0))
    return (first.groupBy("text", "chars").agg(F.least(new(0), new(1)).alias("new"))
            .where(NEW_PART * F.col("new") >= F.col("chars")).select("text"))


def recurring_templates(lines: DataFrame, min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """The ``key`` of each boilerplate template, from rows ``text, chars, at, size, key, opening, closing``.

    ``text`` is a hash of the whole text, so lines of exact copies are the same rows.
    """
    lines = lines.dropDuplicates(["text", "at"])
    unrelated = _unrelated_texts(lines).withColumn("unrelated", F.lit(1))
    return (lines.where("key IS NOT NULL").select("key", "text").distinct().join(unrelated, "text", "left")
            .groupBy("key").agg(F.count("unrelated").alias("contexts"), F.count("*").alias("texts"))
            .where((F.col("contexts") >= min_contexts) & (UNRELATED_PART * F.col("contexts") >= F.col("texts")))
            .select("key"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """``docs`` with boilerplate lines taken out of its text, and ``dropped_lines``, how many went.

    All other lines stay as they are and in order. A text that loses no line is unchanged, null and
    empty texts included. Repeated rows are treated alike. Rows keep all their columns; a column
    named ``dropped_lines`` is replaced.
    """
    text = F.col(text_col)
    lines = written(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"), F.length(text).alias("chars"),
                                F.explode(_parsed_lines(text)).alias("l")).select("id", "text", "chars", "l.*"), "parsed-lines")
    # An id has few boilerplate templates: at most as many as its text has lines.
    marked = (lines.select("id", "key").join(recurring_templates(lines.drop("id"), min_contexts), "key", "left_semi")
              .groupBy(F.col("id").alias("__line_id")).agg(F.collect_set("key").alias("__recurring")))
    joined = docs.drop("dropped_lines").join(marked, docs[id_col].eqNullSafe(marked["__line_id"]), "left")
    kept = let(_lines(F.col(text_col)), lambda lines: F.filter(
        lines, lambda x: ~F.coalesce(F.array_contains("__recurring", template_key(x)), F.lit(False))))
    cut = F.when(F.col("__recurring").isNotNull(), let(kept, lambda k: F.struct(
        F.array_join(k, "\n").alias("text"), (F.size(_lines(F.col(text_col))) - F.size(k)).alias("n"))))
    columns = [F.coalesce("__cut.text", text_col).alias(c) if c == text_col else F.col(f"`{c}`")
               for c in docs.columns if c != "dropped_lines"]
    return joined.withColumn("__cut", cut).select(*columns, F.coalesce("__cut.n", F.lit(0)).alias("dropped_lines"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table's ids and texts without boilerplate lines."""
    return drop_recurring_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
