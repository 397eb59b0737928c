"""Training text from conversation logs: events are folded into final messages and rendered with a loss mask.

A log has one row per event: ``conv_id``, ``position`` (the message's place, of any sortable type),
``seq`` (the event's place in the log), ``kind``, ``role`` and ``text``. The kinds are:

* ``message`` opens a message with its role and first text.
* ``delta`` adds streamed text to the end.
* ``edit`` replaces the text.
* ``regenerate`` drops the text, and what follows is the new answer.

A message is rendered as ``<s>role``, a line feed, the text, ``</s>`` and a line feed. Control strings inside a text
get a backslash after their first character, and ones that have backslashes there already get one more, so a text can
never open or close a turn and is restored exactly by taking one backslash away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import let

TRAINED_ROLE = "assistant"
_CONTROL = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Return ``conv_id, position, role, text``: the final state of each message.

    Events of one message are gathered, never those of a whole conversation. Events apply in order of ``seq``, and
    repeated places in order of kind, role and text. Null texts count as empty. The role is the last one named.
    A message whose opening event is missing starts empty.
    """
    log = F.sort_array(F.collect_list(F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))

    def folded(es: Column) -> Column:
        begin = F.coalesce(F.array_max(F.transform(es, lambda e, i: F.when(e["kind"] != "delta", i))), F.lit(0))
        roles = F.filter(F.transform(es, lambda e: e["role"]), lambda r: r.isNotNull())
        return F.struct(F.get(roles, F.size(roles) - 1).alias("role"),
                        F.array_join(F.transform(F.slice(es, begin + 1, F.size(es)), lambda e: e["text"]), "").alias("text"))

    return (events.groupBy("conv_id", "position").agg(log.alias("log"))
            .select("conv_id", "position", let(F.col("log"), folded).alias("m")).select("conv_id", "position", "m.*"))


def render_conversations(messages: DataFrame) -> DataFrame:
    """Return ``conv_id, formatted, loss_spans`` for each conversation of ``conv_id, position, role, text``.

    ``loss_spans`` lists the assistant's texts as ``start, length`` in UTF-8 bytes of ``formatted``. A null role is
    rendered as an empty one. One row holds a whole conversation, so its length is limited by what a string can hold.
    """
    head = F.concat(F.lit("<s>"), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    parts = messages.select("conv_id", "position", (F.col("role") == TRAINED_ROLE).alias("trained"),
                            head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    turn = F.concat("head", "body", F.lit("</s>\n"))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("turn", turn).withColumn(
        "start", F.coalesce(F.sum(F.octet_length("turn")).over(before), F.lit(0)) + F.octet_length("head"))
    span = F.when(F.col("trained"), F.struct(F.col("start").cast("int").alias("start"), F.octet_length("body").alias("length")))
    return placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "turn"))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    ).select("conv_id", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The ``role, text`` of each turn, read back from a rendered conversation."""
    turns = F.split(formatted, "</s>\n")
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: let(F.instr(t, "\n"), lambda at: F.struct(
        F.url_decode(F.substring(t, F.lit(4), at - 4)).alias("role"),
        unescape(F.substring(t, at + 1, F.length(t))).alias("text"))))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, restored and joined."""
    return let(formatted.cast("binary"), lambda data: F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.decode(F.substring(data, s["start"] + 1, s["length"]), "UTF-8"))), ""))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of rendered conversations, all read back from ``formatted`` and its loss mask."""
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (conversations.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("trained", read_trained_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
