"""Conversation repair against all possible edits of short conversations, and odd rows."""

import hashlib
import random
import re
from heapq import heappop, heappush

from ovenflow.llm.turn_repair import cheapest_repair, conversation_digests, repair_conversations


def _search(initials: str, faults: str) -> tuple[int, str]:
    """The cheapest and then least audit, by trying edits in order of cost and audit."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, place, roles = heappop(queue)
        if place == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        for role in "ua":
            heappush(queue, (cost + 5, audit + "I", place, roles + role))
        if place < len(initials):
            heappush(queue, (cost + 2, audit + "D", place + 1, roles))
            if faults[place] not in "bd":
                more = 5 * (faults[place] == "t")
                heappush(queue, (cost + more, audit + "K", place + 1, roles + initials[place]))
                for role in "ua":
                    heappush(queue, (cost + 1 + more, audit + "R", place + 1, roles + role))
        # Roles that no longer start a well-formed conversation lead nowhere.
        while queue and not re.fullmatch("s?(ua)*u?", queue[0][3]):
            heappop(queue)


def test_least_cost_and_audit_of_all_edits():
    chance = random.Random(5)
    for _ in range(400):
        n = chance.randint(1, 6)
        initials = "".join(chance.choice("suuaa?") for _ in range(n))
        faults = "".join(chance.choice("----bdt") for _ in range(n))
        cuts = sorted(chance.sample(range(1, n), chance.randint(0, min(2, n - 1))))
        blocks = [(initials[a:b], faults[a:b]) for a, b in zip([0, *cuts], [*cuts, n])]
        cost, audits = cheapest_repair(blocks)
        assert (cost, "".join(audits)) == _search(initials, faults), blocks


def test_blocks_do_not_change_a_long_conversation():
    chance = random.Random(6)
    initials = "".join(chance.choice("uaua?s") for _ in range(40))
    faults = "".join(chance.choice("-----bdt") for _ in range(40))
    cost, audits = cheapest_repair([(initials, faults)])
    parts = cheapest_repair([(initials[i : i + 8], faults[i : i + 8]) for i in range(0, 40, 8)])
    assert parts == (cost, parts[1]) and "".join(parts[1]) == audits[0]


# Invented chat turns.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One?"), (2, 1, "user", "Two."), (2, 1, "user", "Two."), (2, 4, "assistant", None),
    (3, None, "user", "Cut off"), (3, None, None, "Who?"),
    (None, 7, "assistant", "Lost.\u2028"),
    (4, 0, "user", " \t\n"), (4, 9, "assistant", ""),
]


def test_odd_rows(spark):
    messages = spark.createDataFrame(ROWS, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 as place", "'x' as initial", "2 as conversation")
    reports, edited = repair_conversations(messages)
    found = {r.conversation: tuple(r)[1:] for r in reports.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (2, 1, 1, 0, 2, 5, "KRDD")
    assert found[3] == (0, 0, 0, 1, 1, 4, "DD")
    assert found[4] == (8, 2, 0, 0, 0, 4, "DD")
    assert found[None] == (0, 0, 0, 1, 0, 2, "D")
    texts = [(r.role, r.text) for r in edited.where("conversation = 2 and edit <> 'D'").orderBy("number").collect()]
    assert texts == [("user", "One?"), ("assistant", "Two.")]
    digests = {r.conversation: r.sha256 for r in conversation_digests(edited).collect()}
    assert digests == {
        1: hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Hi.").hexdigest(),
        2: hashlib.sha256(b"user:One?\nassistant:Two.").hexdigest(),
    }


def test_no_messages(spark):
    reports, edited = repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert reports.count() == edited.count() == conversation_digests(edited).count() == 0


def test_a_conversation_over_many_tasks(spark):
    """Its audit is that of the same messages in one list."""
    rows = [(7, turn, "user" if turn % 2 == 0 or turn % 11 == 0 else "assistant", "" if turn % 13 == 0 else f"Message {turn}.") for turn in range(600)]
    reports, _ = repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    initials, faults = "".join(r[2][0] for r in rows), "".join("-" if r[3] else "b" for r in rows)
    cost, audits = cheapest_repair([(initials[i : i + 10], faults[i : i + 10]) for i in range(0, 600, 10)])
    report = reports.first()
    assert (report.cost, report.audit) == (cost, "".join(audits))
