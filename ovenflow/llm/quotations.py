"""Conversations in reply order, from messages that quote each other.

Mail and forum exports mark quoted lines with ``>``, once for each level, and rarely say
which message is answered. Here each message is cut into passages of equal quote level.
The hashes of quoted passages, white space and case aside, are joined to those of the
messages they were taken from. That gives every message the one it answers, and a
conversation is then put in order by threads, with all quotations taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ovenflow.llm.common import materialized

_QUOTE_MARKS = "^(?:[ \\t]*>)+[ \\t]?"
_TURNS_IN_RANGE = 64


def _lines(text: str) -> Column:
    """The lines of a text, in order, as ``level`` (0: the author's own) and ``body``."""
    marks = lambda line: F.regexp_count(F.regexp_extract(line, _QUOTE_MARKS, 0), F.lit(">"))
    return F.transform(F.split(text, "\r?\n"), lambda line: F.struct(marks(line).alias("level"), F.regexp_replace(line, _QUOTE_MARKS, "").alias("body")))


def _passages(lines: str) -> Column:
    """Neighbouring lines of one level together, as ``level`` and ``body``."""
    # Lines are glued into one text in which U+0001 starts a passage and U+0002 ends its level.
    before = lambda i: F.get(lines, i - 1)["level"]
    glued = F.transform(
        lines,
        lambda line, i: F.when((i > 0) & (before(i) == line["level"]), F.concat(F.lit("\n"), line["body"])).otherwise(F.concat(F.lit("\x01"), line["level"].cast("string"), F.lit("\x02"), line["body"])),
    )
    parts = F.filter(F.split(F.array_join(glued, ""), "\x01"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(F.substring_index(part, "\x02", 1).cast("int").alias("level"), F.regexp_replace(part, "^[0-9]+\x02", "").alias("body")))


def _normalized(body: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(body), "\\s+", " "))


def _fingerprints(body: Column) -> Column:
    """Hashes of a whole passage, of its pairs of neighbouring lines and of each line, so that
    a part of a message can be recognised; each with its first line and number of lines."""
    piece = lambda start, n, text: F.struct(start.cast("int").alias("start"), n.cast("int").alias("n"), F.xxhash64(text).alias("passage"))

    def pieces(lines: Column) -> Column:
        whole = F.array(piece(F.lit(0), F.size(lines), F.array_join(lines, " ")))
        single = F.transform(lines, lambda line, i: piece(i, F.lit(1), line))
        pairs = F.transform(F.slice(lines, 1, F.size(lines) - 1), lambda line, i: piece(i, F.lit(2), F.concat_ws(" ", line, F.get(lines, i + 1))))
        return F.when(F.size(lines) > 2, F.concat(whole, pairs, single)).when(F.size(lines) > 1, F.concat(whole, single)).when(F.size(lines) > 0, whole)

    filled = F.filter(F.transform(F.split(body, "\n"), _normalized), lambda line: line != "")
    return F.get(F.transform(F.array(filled), pieces), F.lit(0))


def _latest_origins(said: DataFrame, quoted: DataFrame) -> DataFrame:
    """The rows of ``quoted`` whose passage was said in an earlier turn, with the latest such turn as ``origin``.

    A running maximum over the turns finds it without pairing messages. It runs within
    ranges of turns, and each range starts with the maximum of those before it, so a
    passage that a long conversation repeats is spread over tasks.
    """
    numeric = isinstance(said.schema["turn"].dataType, NumericType)
    span = F.floor(F.col("turn") / _TURNS_IN_RANGE).cast("bigint") if numeric else F.lit(0).cast("bigint")
    events = said.withColumn("origin", F.col("turn")).unionByName(quoted, allowMissingColumns=True)
    events = events.where("conversation is not null and turn is not null").distinct().withColumn("span", span)
    before = Window.partitionBy("conversation", "passage").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("conversation", "passage", "span").agg(F.max("origin").alias("last")).withColumn("origin", F.max("last").over(before))
    events = events.unionByName(carried.where("origin is not null").drop("last").withColumn("turn", F.col("origin")), allowMissingColumns=True)
    # Of one turn, quotations come first: they don't quote their own message.
    so_far = Window.partitionBy("conversation", "passage", "span").orderBy("turn", F.col("origin").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("origin", F.max("origin").over(so_far)).where("place is not null and origin is not null")


def _threads(replies: DataFrame) -> DataFrame:
    """For every reply the turn that opened its thread, as ``thread``.

    Each round moves the replies that haven't arrived twice as far up as the last one.
    """
    found = replies.select("conversation", "turn", F.col("reply_to").alias("thread"), F.lit(False).alias("arrived"))
    while True:
        above = found.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("arrived").alias("above_arrived"))
        moved = found.where("not arrived").join(above, ["conversation", "thread"], "left").select(
            "conversation", "turn", F.coalesce("higher", "thread").alias("thread"), F.coalesce("above_arrived", F.lit(True)).alias("arrived")
        )
        found = materialized(found.where("arrived").union(moved))
        if found.where("not arrived").isEmpty():
            return found.drop("arrived")


def reply_ordered(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Messages without quotations, each with the one it answers, in reply order.

    Returns one row per input row, sorted: the conversation column, ``thread`` (turn of the
    message that opened the thread), the turn and role columns, ``reply_to`` (turn of the
    message answered, or null) and ``text``. A message answers the latest of the earlier
    messages it quotes with the fewest quote marks. Where a passage stands in several
    earlier messages, the latest is its origin. Within a thread messages keep their turns' order, so
    each follows the one it answers. A message that quotes nothing known opens a thread. A
    null text counts as empty; rows with a null conversation or turn are kept, unlinked.
    Repeated turns are linked alike.
    """
    columns = [F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role")]
    lines = messages.select(*columns, F.coalesce(F.translate(F.col(text_col).cast("string"), "\x01\x02", ""), F.lit("")).alias("_text")).select(
        "conversation", "turn", "role", _lines("_text").alias("_lines")
    )
    parsed = lines.select("conversation", "turn", "role", _passages("_lines").alias("passages"))
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["body"]), "\n")
    quotes = F.filter("passages", lambda p: p["level"] > 0)
    # Stored, as the steps below read it three times.
    parsed = materialized(parsed.select("conversation", "turn", "role", F.trim(own, F.lit(" \t\r\n")).alias("text"), quotes.alias("quotes")))

    said = parsed.select("conversation", "turn", F.explode(_fingerprints(F.col("text"))).alias("piece")).select("conversation", "turn", "piece.passage")
    quoted = parsed.select("conversation", "turn", F.posexplode("quotes").alias("place", "quote"))
    quoted = quoted.select("conversation", "turn", "place", "quote.level", F.explode(_fingerprints(F.col("quote.body"))).alias("piece"))
    found = _latest_origins(said, quoted.select("conversation", "turn", "place", "level", "piece.*"))
    # A quoted line comes from where most of its neighbours stand with it, not from a later message that happens to repeat it.
    found = found.withColumn("line", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)))
    found = found.groupBy("conversation", "turn", "place", "level", "line").agg(F.max_by("origin", F.struct("n", "origin")).alias("origin"))
    replies = found.groupBy("conversation", "turn").agg(F.max_by("origin", F.struct(-F.col("level"), "origin")).alias("reply_to"))

    replies = materialized(replies)
    linked = parsed.join(replies, ["conversation", "turn"], "left").join(_threads(replies), ["conversation", "turn"], "left")
    return linked.select(
        F.col("conversation").alias(conversation_col), F.coalesce("thread", "turn").alias("thread"), F.col("turn").alias(turn_col), F.col("role").alias(role_col), "reply_to", "text"
    ).orderBy(conversation_col, "thread", turn_col)
