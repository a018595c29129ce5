"""URL filtering by host rules and, where none fits, by character language models.

URLs that a rule allows or blocks are examples of wanted and unwanted addresses. Two
variable-order Markov models, one of each kind, learn which characters follow which in
them: a context seen often speaks for itself, a rarer one leans on the shorter context
below it. An undecided URL gets the difference of its log-likelihoods under both models
per character, and passes from the threshold upwards that separates held-out examples best.

The models cover pairs of preceding characters over a small alphabet, so together they
are one table of fixed size, whatever the number of URLs. Scoring shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters told apart; digits count as 0 and all others as one more symbol.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_~%+,:"
_SYMBOLS = len(ALPHABET) + 1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str]


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column; both empty without ``://`` or for null."""
    has_host = F.coalesce(F.col(url).contains("://"), F.lit(False))
    rest = F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)
    return F.when(has_host, host).otherwise(""), F.when(has_host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)).otherwise("")


def matching_rule(rules: Sequence[Rule], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule that fits, and its action; null if none does.

    A rule is an action and a host with the start of a path, as in ``("block",
    "example.com/en/")``; it covers the host and all its subdomains.
    """
    rule = action = F.lit(None).cast("string")
    for act, pattern in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = pattern.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith(slash + start)
        rule, action = F.when(fits, F.lit(pattern)).otherwise(rule), F.when(fits, F.lit(act)).otherwise(action)
    return rule, action


def _codes(address: str) -> Column:
    """The characters of an address as numbers below _SYMBOLS."""
    plain = F.translate(address, _UPPER + "123456789", _LOWER + "000000000")
    return F.when(F.length(address) > 0, F.transform(F.split(plain, ""), lambda c: F.position(c, F.lit(ALPHABET)))).otherwise(F.array().cast("array<int>"))


def _character_table(examples: DataFrame, weight: float) -> DataFrame:
    """The difference of both models' log-probabilities for every context and character.

    ``examples`` has ``address`` and ``action``. One row per ``place``, which numbers two
    preceding characters and the next one; the text before an address is symbol 0.
    """
    padded = examples.select("action", F.concat(F.array(F.lit(0), F.lit(0)), _codes("address")).alias("codes"))
    triples = F.transform(
        F.sequence(F.lit(2), F.size("codes") - 1), lambda i: (F.get("codes", i - 2) * _SYMBOLS + F.get("codes", i - 1)) * _SYMBOLS + F.get("codes", i)
    )
    counted = padded.where(F.size("codes") > 2).select("action", F.explode(triples).alias("place")).groupBy("place").agg(
        F.count_if(F.col("action") == "allow").alias("allow"), F.count_if(F.col("action") == "block").alias("block")
    )
    places = examples.sparkSession.range(_SYMBOLS**3).select(F.col("id").cast("int").alias("place"))
    table = places.join(counted, "place", "left").na.fill(0).select(
        "place", "allow", "block", F.expr(f"place div {_SYMBOLS}").alias("before"), F.expr(f"place div {_SYMBOLS} % {_SYMBOLS}").alias("last"), (F.col("place") % _SYMBOLS).alias("next")
    )
    everything = Window.partitionBy(F.lit(0))
    columns = {}
    for kind in ("allow", "block"):
        chance = F.lit(1 / _SYMBOLS)
        for context, seen in ((everything, ["next"]), (Window.partitionBy("last"), ["last", "next"])):
            chance = (F.sum(kind).over(Window.partitionBy(*seen)) + weight * chance) / (F.sum(kind).over(context) + weight)
        columns[kind] = F.log((F.col(kind) + weight * chance) / (F.sum(kind).over(Window.partitionBy("before")) + weight))
    return table.select("place", (columns["allow"] - columns["block"]).alias("gain"))


def _score(address: str, gains: Column) -> Column:
    """Log-likelihood difference per character; zero for an empty address."""
    total = F.aggregate(
        _codes(address),
        F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("sum")),
        lambda s, c: F.struct(
            ((s["before"] * _SYMBOLS + c) % (_SYMBOLS * _SYMBOLS)).alias("before"), (s["sum"] + F.get(gains, s["before"] * _SYMBOLS + c)).alias("sum")
        ),
        lambda s: s["sum"],
    )
    return F.when(F.length(address) > 0, total / F.length(address)).otherwise(0.0)


def _threshold(scored: DataFrame) -> float:
    """The score that separates allowed from blocked examples with the fewest errors, each kind weighted alike."""
    steps = scored.groupBy(F.round("score", 3).alias("score")).agg(F.count_if(F.col("action") == "allow").alias("allow"), F.count_if(F.col("action") == "block").alias("block"))
    below = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    # Allowed examples below the cut and blocked ones from it upwards are errors.
    share = lambda kind: F.try_divide(F.coalesce(F.sum(kind).over(below), F.lit(0)), F.sum(kind).over(whole))
    errors = share("allow") + 1 - share("block")
    # The cut lies halfway between two neighbouring scores.
    cut = F.coalesce((F.col("score") + F.lag("score").over(Window.orderBy("score"))) / 2, F.col("score"))
    both = steps.select(cut.alias("score"), errors.alias("errors")).where("errors is not null")
    best = both.orderBy("errors", F.abs("score"), "score").first()
    return best["score"] if best else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", weight: float = 5.0) -> DataFrame:
    """A verdict for every URL.

    Returns one row per input row: the id column, ``host``, ``path``, ``rule`` (the
    longest that fits, or null), ``score`` (null where a rule decides) and ``verdict``,
    ``allow`` or ``block``. One in five of the URLs that rules decide is kept out of the
    models and sets the threshold. ``weight`` is how many observations a context needs
    before it counts as much as the shorter one. A URL without host scores zero. Without
    examples of both kinds the threshold is zero. Other columns are not read.
    """
    host, path = host_and_path("_url")
    parts = pages.select(F.col(id_col), F.col(url_col).cast("string").alias("_url")).select(id_col, host.alias("host"), path.alias("path"))
    rule, action = matching_rule(rules)
    parts = parts.select("*", rule.alias("rule"), action.alias("action"), F.concat("host", "path").alias("address"))
    decided = parts.where("action is not null")
    held_out = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    table = _character_table(decided.where(~held_out), weight)
    # The table has _SYMBOLS ** 3 numbers; as a constant it reaches every task with the plan.
    numbers = table.agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", F.round("gain", 3).alias("gain")))), lambda x: x["gain"].cast("string")), ",")).first()[0]
    gains = F.split(F.lit(numbers), ",").cast("array<double>")
    threshold = _threshold(decided.where(held_out).select("action", _score("address", gains).alias("score")))
    scored = parts.withColumn("score", F.when(F.col("action").isNull(), _score("address", gains)))
    verdict = F.coalesce("action", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select(id_col, "host", "path", "rule", "score", verdict.alias("verdict"))
