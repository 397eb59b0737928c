"""Repairs the structure of conversations with the fewest and cheapest edits.

A sound conversation is empty, or has turns of user and assistant by turns, perhaps after a system message, and ends with the
assistant. Messages can be kept, given another role, deleted or inserted. Each choice is a step in a lattice whose nodes say
how many messages are done and whose turn it is, so the cheapest repair is a shortest path, found by an auction:

* Every node has a price, at first too low. A path grows from a node along its best step. If that step and the price behind it
  cost more than the node's own price, the price is raised and the path shrinks by one node; otherwise the path goes on.
* A path that reaches a node of known distance is done, and all prices on it are distances. Nodes are taken from the
  last message to the first, so paths stay short, however long the conversation.
* The steps whose cost is exactly the difference of two prices are those of cheapest repairs. Of these the
  repair takes the first in the alphabet each time.

Tasks read the messages of a conversation in order and hold a few bytes for each, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.llm.tables import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Whose message was last, by its initial, and whose may follow.
NOBODY, FOLLOWS = "", {"": "su", "s": "u", "u": "a", "a": "u"}
_NODES, _ENDS = tuple(FOLLOWS), ("", "a")
_NAMES = {"u": "user", "a": "assistant"}
_ROWS = 4096

Step = tuple[int, str, bool, str]  # cost, edit, whether it finishes the message, the next node


def _steps(node: str, role: str | None, fault: str | None) -> list[Step]:
    """All steps from a node before a message with this role initial, or at the end of the conversation if ``role`` is None."""
    new = FOLLOWS[node][-1]  # the user or the assistant
    steps = [(INSERT_COST, INSERT, False, new)]
    if role is None:
        return steps + [(0, "", True, node)] * (node in _ENDS)
    steps.append((DELETE_COST, DELETE, True, node))
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        steps.append((REROLE_COST + extra, REROLE, True, new))
        if role and role in FOLLOWS[node]:
            steps.append((extra, KEEP, True, role))
    return steps


@cache
def _auction(role: str | None, fault: str | None, behind: tuple[int, ...]) -> tuple[tuple[int, ...], int, dict[str, tuple[str, str]]]:
    """The nodes before a message, given the prices ``behind`` it, the least of which is 0.

    Returns their prices above the least of them, that least price, and for each node the edits up to the end of the message and the node reached.
    """
    prices, known, after = dict.fromkeys(_NODES, 0), set(), dict(zip(_NODES, behind))
    steps = {node: _steps(node, role, fault) for node in _NODES}
    total = lambda step: step[0] + (after if step[2] else prices)[step[3]]
    for origin in _NODES:
        path = [origin]
        while True:
            node = path[-1]
            best = min(steps[node], key=total)
            if prices[node] < total(best):
                prices[node] = total(best)
                path = path[:-1] or path
            elif best[2] or best[3] in known:
                break
            else:
                path.append(best[3])
        known.update(path)
    edits = {}
    for origin in _NODES:
        node, taken, finished = origin, "", False
        while not finished:
            _, edit, finished, to = min((s for s in steps[node] if total(s) == prices[node]), key=lambda s: s[1])
            node, taken = to, taken + edit
        edits[origin] = taken, node
    least = min(prices.values())
    return tuple(p - least for p in prices.values()), least, edits


def cheapest_edits(messages: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits of messages given as (role initial, fault)."""
    prices, cost, edits = _auction(None, None, (0,) * len(_NODES))
    choices = [edits]
    for role, fault in reversed(messages):
        prices, more, edits = _auction(role, fault, prices)
        cost += more
        choices.append(edits)
    node, audit = NOBODY, []
    for edits in reversed(choices):
        taken, node = edits[node]
        audit.append(taken)
    return cost + prices[_NODES.index(NOBODY)], "".join(audit)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, _ROWS).columns))


def _frames(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == _ROWS or size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _report(conv_id, rows: Iterable[tuple]) -> Iterator[tuple]:
    turns, first, last, previous, messages = 0, None, None, None, []
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = 0
    for _, turn, role, fault in rows:
        if turn is not None and turn != last:
            turns, first, last = turns + 1, turn if first is None else first, turn
        if fault:
            counts[fault] += 1
        illegal += previous is not None and previous + role not in ("su", "ua", "au")
        previous = role
        messages.append((role, fault))
    cost, audit = cheapest_edits(messages)
    yield conv_id, last - first + 1 - turns if turns else 0, *counts.values(), illegal, cost, audit


def _repaired(conv_id, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The messages left after the edits of a conversation, whose first row holds their initials."""
    edits, node, place = iter(next(rows)[3]), NOBODY, 0

    def sound(role: str | None, text: str) -> tuple:
        """The next message, with its own role or that of whose turn it is."""
        nonlocal node, place
        node, place = role[0] if role else FOLLOWS[node][-1], place + 1
        return conv_id, place - 1, role or _NAMES[node], text

    for edit in edits:
        if edit == INSERT:
            yield sound(None, "")
            continue
        _, _, role, text = next(rows)
        if edit != DELETE:
            yield sound(role if edit == KEEP else None, text)


def _digest(conv_id, rows: Iterable[tuple]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for i, (_, _, role, text) in enumerate(rows):
        digest.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
    yield conv_id, digest.hexdigest()


def _by_conversation(rows: DataFrame, order: list, columns: list[str], body, schema: str) -> DataFrame:
    """The rows that ``body`` makes of those of each conversation, which it reads one after the other in the given order."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(schema)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda row: row[0])
        return _frames((out for conv_id, own in groups for out in body(conv_id, own)), arrow)

    return rows.sortWithinPartitions("conv_id", *order).select("conv_id", *columns).mapInArrow(run, schema)


def _messages(messages: DataFrame) -> DataFrame:
    """The messages with those of each conversation in one task."""
    return messages.select("conv_id", F.col("turn").cast("long").alias("turn"),
                           *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))).repartition("conv_id")


def repair_reports(messages: DataFrame) -> DataFrame:
    """Return each conversation's faults and cheapest repair.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: missing turn numbers, messages by their first fault, neighbours
    with roles that may not follow each other, and the cost and initials of the edits. A message is blank without a character other than white space,
    a duplicate if the conversation has its role and text before, and truncated if its last such character is none of ``.!?``.

    Messages are taken by ``turn``, those without one first, and by role and text within a turn. A null role or text is one space. Rows
    without a conversation make one of their own. Other columns are ignored. An empty table gives no rows.
    """
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("earlier") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    rows = (_messages(messages).withColumn("earlier", earlier)
            .withColumns({"initial": F.substring("role", 1, 1), "fault": fault}))
    return _by_conversation(rows, [F.asc_nulls_first("turn"), "role", "text", "earlier"], ["turn", "initial", "fault"], _report,
                            "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_messages(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Return ``conv_id, place, role, text``: the messages after the edits in ``reports``, numbered from 0 in each conversation.

    ``reports`` holds ``conv_id`` and ``audit`` for every conversation of ``messages``, as ``repair_reports`` returns them. Inserted messages have an empty text.
    """
    # The edits of a conversation come before its messages, so no task has to hold its texts.
    edits = reports.select("conv_id", F.lit(None).cast("long"), F.lit(None).cast("string"), "audit")
    rows = _messages(messages).withColumn("later", F.lit(True)).union(edits.withColumn("later", F.lit(False))).repartition("conv_id")
    return _by_conversation(rows, ["later", F.asc_nulls_first("turn"), "role", "text"], ["turn", "role", "text"], _repaired,
                            "place long, role string, text string")


def repair_digests(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """The reports with ``repaired_sha256``, a digest of the repaired ``role:text`` lines, for each ``conv_id`` of ``conversations``.

    Conversations without messages have zeros, no edits and the digest of an empty text.
    """
    reports = written(repair_reports(messages), "repair-reports")
    repaired = repaired_messages(messages, reports).repartition("conv_id")
    digests = _by_conversation(repaired, ["place"], ["place", "role", "text"], _digest, "repaired_sha256 string")
    own = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = (own.join(reports, F.col("id").eqNullSafe(reports["conv_id"]), "left").drop("conv_id")
             .join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left").drop("conv_id"))
    missing = {c: 0 for c in reports.columns[1:-1]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return found.fillna(missing).withColumnRenamed("id", "conv_id")
