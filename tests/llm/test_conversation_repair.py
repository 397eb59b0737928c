"""Conversation repair, against all cheapest edits found by a plain search. The chats are made up for the tests."""

import hashlib
import heapq
import random
import re

from ledgerline.llm.conversation_repair import cheapest_edits, repair_digests, repair_reports, repaired_messages

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(messages):
    """The least (cost, edits) and its roles, from a search over all edits in order of cost and then of the alphabet."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(messages) and SOUND.fullmatch(roles):
            return cost, edits
        # What may follow depends on the last role only; an equal place reached later is no cheaper and no earlier in the alphabet.
        if (at, roles[-1:], edits) in done or len(roles) > 2 * len(messages) + 4:
            continue
        done.add((at, roles[-1:], edits))
        steps = [(3, "I", at, r) for r in "ua"]
        if at < len(messages):
            role, fault = messages[at]
            steps.append((4, "D", at + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps += [(extra, "K", at + 1, role)] * bool(role) + [(3 + extra, "R", at + 1, r) for r in "ua"]
        for price, edit, to, role in steps:
            if not role or re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + price, edits + edit, to, roles + role))
    raise AssertionError("no repair")


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(3)
    for _ in range(400):
        messages = [(rng.choice("ssuuuaaa t") if rng.random() < 0.97 else "", rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                    for _ in range(rng.randint(0, 6))]
        assert cheapest_edits(messages) == cheapest(messages), messages


def plain_report(rows):
    """One conversation's report and repaired messages, written out step by step."""
    rows = sorted(((t is not None, t or 0, r or " " if r != "" else "", " " if x is None else x) for t, r, x in rows))
    seen, messages, faults = set(), [], []
    for _, _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        messages.append((role[:1], fault))
        faults.append(fault)
    turns = {t for known, t, _, _ in rows if known}
    cost, audit = cheapest(messages)
    out, at = [], 0
    for edit in audit:
        turn = "assistant" if out and out[-1][0][0] == "u" else "user"
        if edit == "I":
            out.append((turn, ""))
            continue
        if edit != "D":
            out.append((rows[at][2] if edit == "K" else turn, rows[at][3]))
        at += 1
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), out


def chats(rng, n):
    texts = ["Hi.", "Hi.", "Why?", "cut off", "", " \n", None, "Yes! \n", "é. "]
    return {i: [(rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts))
                for _ in range(rng.randint(0, 6))] for i in [None, *range(n)]}


def test_reports_and_messages_equal_plain_ones(spark):
    own = chats(random.Random(5), 70)
    table = spark.createDataFrame([(i, *m, "x") for i, rows in own.items() for m in rows],
                                  "conv_id long, turn int, role string, text string, later string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in own], "conv_id long")
    expected = {i: plain_report(rows) for i, rows in own.items()}
    found = {r.conv_id: tuple(r) for r in repair_digests(table, ids).select("conv_id", *repair_reports(table).columns[1:], "repaired_sha256").collect()}
    assert found == {i: (i, *report, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())
                     for i, (report, out) in expected.items()}
    messages = repaired_messages(table, repair_reports(table)).orderBy("conv_id", "place").collect()
    assert [(r.role, r.text) for r in messages if r.conv_id == 7] == expected[7][1]


def test_long_conversation(spark):
    """A hundred thousand turns, with one fault in each hundred."""
    rows = spark.range(100_000).selectExpr("'c' AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat(id, if(id % 100 = 7, '', '.')) AS text")
    report = repair_reports(rows).first()
    assert (report.truncated, report.cost, report.audit) == (1000, 3000, "K" * 100_000)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert repair_reports(empty).collect() == repair_digests(empty, empty).collect() == []
