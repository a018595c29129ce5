"""Repair of conversations with missing, repeated, cut off or mislabelled messages.

A well-formed conversation is empty, or an optional system message and then pairs of a user
and an assistant message. The cheapest edits that make one well-formed are found by
aligning its messages to the alternating role string of every feasible length (Wagner and
Fischer's edit distance). The cheapest cost so far bounds how far an alignment can leave the
diagonal, so only a narrow band of each table is filled in (Ukkonen). Each alignment is
traced back to its audit, the edits' initials in order, and of equally cheap ones the least
in ASCII order counts.

Messages are sorted over the whole table and numbered in that order, so a long conversation
lies on many tasks. It is aligned in blocks of a few messages, once for each role that may
come before a block, and the blocks are then joined at the least total cost. That gives the
same audit as one large alignment, in time that grows with the length, not its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.llm.common import materialized, slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLE_NAMES = {"u": "user", "a": "assistant"}

#: Messages aligned at a time, as a power of two.
_BLOCK_BITS = 4

#: What closes a conversation after each last role.
_CLOSING = {"": "", "a": "", "u": INSERT, "s": INSERT * 2}


def _next_role(last: str) -> str:
    return "a" if last == "u" else "u"


def _role_strings(last: str, length: int) -> list[str]:
    """The role initials that may follow ``last``, ``length`` of them."""
    pairs = ("ua" * (length + 1))[last == "u" :]
    return [pairs[:length]] + (["s" + pairs[: length - 1]] if last == "" and length else [])


def _align(initials: str, faults: str, roles: str, limit: int) -> tuple[int, str] | None:
    """The cheapest cost and least audit that turn a block into ``roles``, if within ``limit``.

    No audit ends with an insertion: those before a message belong to its block.
    """
    n, surplus = len(initials), len(roles) - len(initials)
    # Beyond these diagonals insertions and the deletions that undo them exceed the limit.
    low = -((limit - INSERT_COST * surplus) // (INSERT_COST + DELETE_COST))
    high = (limit + DELETE_COST * surplus) // (INSERT_COST + DELETE_COST)
    width = high - low + 1
    never = limit + 1
    table = [[never] * width for _ in range(n + 1)]  # cost from here to the end, by message and diagonal
    table[n][surplus - low] = 0

    def moves(i: int, k: int) -> Iterator[tuple[str, int, int, int]]:
        """Edit, cost, and the place it leads to, in ASCII order of edits."""
        role = roles[i + low + k : i + low + k + 1]
        if k > 0:
            yield DELETE, DELETE_COST, i + 1, k - 1
        if role and role != "s" and k + 1 < width:
            yield INSERT, INSERT_COST, i, k + 1
        if role and faults[i] not in "bd":
            extra = TRUNCATED_COST if faults[i] == "t" else 0
            if role == initials[i]:
                yield KEEP, extra, i + 1, k
            elif role != "s":
                yield REROLE, REROLE_COST + extra, i + 1, k

    for i in range(n - 1, -1, -1):
        for k in range(width - 1, max(0, -i - low) - 1, -1):
            table[i][k] = min((cost + table[to][at] for _, cost, to, at in moves(i, k)), default=never)
    i, k = 0, -low
    total = table[i][k]
    if total > limit:
        return None
    audit = ""
    while i < n:
        edit, _, i, k = next(m for m in moves(i, k) if m[1] + table[m[2]][m[3]] == table[i][k])
        audit += edit
    return total, audit


@lru_cache(maxsize=100_000)
def _block_repairs(last: str, initials: str, faults: str) -> dict[str, tuple[int, str]]:
    """The cheapest cost and least audit of a block for every role that can come last in it,
    if ``last`` came last before it."""
    n = len(initials)
    best: dict[str, tuple[int, str]] = {}
    gap = lambda length: max(DELETE_COST * (n - length), INSERT_COST * (length - n))
    longest = n + (DELETE_COST * n + TRUNCATED_COST) // INSERT_COST + 2
    for length in sorted(range(longest + 1), key=gap):
        for roles in _role_strings(last, length):
            end = roles[-1:] or last
            limit = best[end][0] if end in best else DELETE_COST * n + INSERT_COST * length + TRUNCATED_COST
            if gap(length) <= limit and (found := _align(initials, faults, roles, limit)):
                best[end] = min(best.get(end, found), found)
    return best


def cheapest_repair(blocks: list[tuple[str, str]]) -> tuple[int, list[str]]:
    """The least cost, and every block's part of the least audit.

    A block has the role initials of its messages and a fault for each: ``b`` (blank), ``d``
    (duplicate), ``t`` (truncated) or ``-``. Edits that close the conversation stand in the last part.
    """
    ahead = [{last: INSERT_COST * len(edits) for last, edits in _CLOSING.items()}]
    for block in reversed(blocks):
        ahead.append({last: min(cost + ahead[-1][end] for end, (cost, _) in _block_repairs(last, *block).items()) for last in _CLOSING})
    ahead.reverse()
    last, audits = "", []
    for block, here, after in zip(blocks, ahead, ahead[1:]):
        audit, last = min((audit, end) for end, (cost, audit) in _block_repairs(last, *block).items() if cost + after[end] == here[last])
        audits.append(audit)
    if audits:
        audits[-1] += _CLOSING[last]
    return ahead[0][""], audits


def _illegal_neighbours(initials: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))


def _repair_conversation(blocks: list) -> dict:
    """Audit, counts of faults and single edits of a conversation; its blocks are in order."""
    cost, audits = cheapest_repair([(block["initials"], block["faults"]) for block in blocks])
    steps, last = [], ""
    for block, audit in zip(blocks, audits):
        place = 0
        for edit in audit:
            role = None
            if edit in (INSERT, REROLE):
                last = _next_role(last)
                role = ROLE_NAMES[last]
            elif edit == KEEP:
                last = block["initials"][place]
            steps.append({"place": None if edit == INSERT else block["first"] + place, "edit": edit, "role": role})
            place += edit != INSERT
    faults = "".join(block["faults"] for block in blocks)
    return {
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": _illegal_neighbours("".join(block["initials"] for block in blocks)), "cost": cost, "audit": "".join(audits), "steps": steps,
    }


_REPAIR = (
    "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "steps array<struct<place: bigint, edit: string, role: string>>"
)


def _numbered(messages: DataFrame, conversation_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The messages in order of conversation, turn (nulls first), role and text, each with its place.

    Places grow with that order over the whole table and follow each other within a task.
    """
    rows = messages.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    # The bounds between tasks are sent around, so they hold no whole texts.
    spread = rows.repartitionByRange("conversation", "turn", "role", F.substring("text", 1, 32))
    return materialized(spread.sortWithinPartitions("conversation", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()))


def _blocks(rows: DataFrame) -> DataFrame:
    """Role initials and faults of up to ``2 ** _BLOCK_BITS`` neighbouring messages of a conversation together."""
    initial = F.substring("role", 1, 1)
    fault = F.when(~F.col("text").rlike("[^\\x20\\x09-\\x0D]"), "b").when(~F.col("text").rlike("[.!?][\\x20\\x09-\\x0D]*\\z"), "t").otherwise("-")
    marks = rows.select("conversation", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"), fault.alias("fault"))
    # A message is a duplicate unless it comes first among its equals.
    firsts = rows.groupBy("conversation", "role", F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).agg(F.min("place").alias("place"))
    both = marks.unionByName(firsts.select("conversation", "place"), allowMissingColumns=True).withColumn("block", F.shiftright("place", _BLOCK_BITS))
    single = both.repartition("conversation", "block").groupBy("conversation", "block", "place").agg(
        F.max("initial").alias("initial"), F.max("fault").alias("fault"), (F.count("*") == 1).alias("repeated")
    )
    fault = F.when(F.col("repeated") & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    ordered = single.groupBy("conversation", "block").agg(F.sort_array(F.collect_list(F.struct("place", "initial", fault.alias("fault")))).alias("m"))
    joined = lambda name: F.array_join(F.col(f"m.{name}"), "").alias(name + "s")
    return ordered.select("conversation", F.get("m.place", F.lit(0)).alias("first"), joined("initial"), joined("fault"))


def repair_conversations(
    messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Reports on conversations, and their edited messages.

    The first table has a row for each conversation: ``conversation``, ``gaps`` (turn numbers
    missing between the first and last), ``blank``, ``duplicate`` and ``truncated`` (messages
    by their first fault), ``illegal`` (neighbours whose roles don't follow each other),
    ``cost`` and ``audit``. Keeping a message costs nothing, a new role 1, deletion 2 and an
    insertion 5; a truncated message that stays adds 5. Blank and repeated ones are deleted.

    The second has a row for each edit: ``conversation``, ``number`` (from 0, in order),
    ``edit`` (K, R, D or I), ``turn``, ``role`` and ``text`` after it. Inserted messages have
    no turn and an empty text.

    Messages are taken by turn, nulls first, then role and text. A null text counts as empty,
    a null or unknown role as none of the three. Messages with a null conversation form one.
    Other columns are not read. An audit holds a character for every message, so it must fit a string.
    """
    rows = _numbered(messages, conversation_col, turn_col, role_col, text_col)
    whole = _blocks(rows).groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("first", "initials", "faults"))).alias("blocks"))
    repair = F.udf(_repair_conversation, _REPAIR, useArrow=True)
    repaired = materialized(whole.select("conversation", repair("blocks").alias("repair")).select("conversation", "repair.*"))

    turns = rows.where("turn is not null").groupBy("conversation", "turn").agg(F.lit(1).alias("one"))
    gaps = turns.groupBy("conversation").agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).cast("bigint").alias("gaps"))
    reports = repaired.join(gaps.withColumnRenamed("conversation", "c"), F.col("conversation").eqNullSafe(F.col("c")), "left").select(
        "conversation", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    steps = repaired.select("conversation", F.posexplode("steps").alias("number", "step")).select("conversation", "number", "step.*")
    edited = steps.withColumnRenamed("role", "new_role").join(rows.drop("conversation"), "place", "left").select(
        "conversation", "number", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return reports, edited


def conversation_digests(edited: DataFrame) -> DataFrame:
    """``conversation`` and ``sha256`` of its remaining messages as ``role:text``, newline between them.

    A digest has to read a conversation in order, so one task does; it holds one batch at a time.
    Conversations without a remaining message have no row.
    """
    kept = edited.where(F.col("edit") != DELETE).select("conversation", "number", F.concat_ws(":", "role", "text").alias("line"))
    kind = kept.schema["conversation"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conversation", "sha256"]
        current, digest = None, None
        for batch in slices(batches):
            ids, digests = [], []
            for conversation, number, line in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conversation != current:
                    if digest is not None:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([digest.hexdigest()])], names)

    return kept.repartition("conversation").sortWithinPartitions("conversation", "number").mapInArrow(run, f"conversation {kind}, sha256 string")
