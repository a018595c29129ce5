"""Line-first quality rules for documents.

Pages mix prose with menus, buttons, symbol art and legal notices. Each line is judged
on its own, the failing ones are removed, and a document is rejected if too little of
it is left. Documents that are too short or mostly repeat themselves are rejected
whatever their lines look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenflow.llm.common import computed_once

_BLANKS = "[\\x20\\x09-\\x0D]"

#: Notices that sites repeat under any text, in lower case.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "licensed under the",
    "privacy policy",
    "released under the",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
)
_NOTICE = "(?i)" + "|".join(BOILERPLATE_PHRASES)
#: Words that a phrase speaks for at most, so that prose without full stops isn't taken for one notice.
_NOTICE_WORDS = 12


def _mostly_notices(line: Column, words: Column) -> Column:
    """Whether sentences with a notice have at least half of the line's words."""
    sentences = F.filter(F.split(line, "(?<=[.!?。！？])"), lambda sentence: sentence.rlike(_NOTICE))
    spoken_for = lambda sentence: F.least(F.regexp_count(sentence, F.lit("[^\\x20\\x09-\\x0D]+")), _NOTICE_WORDS * F.regexp_count(sentence, F.lit(_NOTICE)))
    return line.rlike(_NOTICE) & (2 * F.aggregate(sentences, F.lit(0), lambda n, sentence: n + spoken_for(sentence)) >= words)


def failing_line(line: Column) -> Column:
    """Whether a line with words fails a rule; blank lines pass.

    - punctuation: every third word or more ends in a run of symbols, or a line of fewer
      than five words doesn't end as a sentence does;
    - navigation: separators stand between groups of at most four words;
    - boilerplate: sentences with one of BOILERPLATE_PHRASES make up half of the line or
      more. Prose that mentions one stays whole.
    """
    words = F.regexp_count(line, F.lit("[^\\x20\\x09-\\x0D]+"))
    runs = F.regexp_count(line, F.lit("[#*$%&!?~=_<>^]{2,}"))
    separators = F.regexp_count(line, F.lit("[|»›•·]"))
    sentence = line.rlike("[.!?…:;。！？][\"'’”»)\\]]*[\\x20\\x09-\\x0D]*$")
    failed = ((runs >= 2) & (3 * runs >= words)) | (~sentence & (words < 5)) | ((separators > 0) & (words <= 5 * separators)) | _mostly_notices(line, words)
    return (words > 0) & failed


def _without_blanks(text: Column) -> Column:
    return F.length(F.translate(text, " \t\n\x0b\f\r", ""))


def judge_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost_percent: int = 30) -> DataFrame:
    """Judges every whole text.

    Returns one row per input row: the id column, ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words inside five-word runs that
    the text has more than once), ``base_failed`` (under 10 words, or over 20% of them
    repeated), ``lost_chars`` (characters in words of removed lines), ``clean_text`` and
    ``kept``, which is false if ``base_failed`` or if over ``max_lost_percent`` percent of
    the characters were lost. A null text counts as empty and is rejected. Other columns
    are not read.
    """
    # Each step names what the next ones use several times, so that it is computed once.
    split = documents.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text")).select(
        id_col, "_text", F.array_remove(F.split("_text", f"{_BLANKS}+"), "").alias("_words"), F.split("_text", "\n").alias("_lines")
    )
    runs = F.when(
        F.size("_words") >= 5,
        F.transform(F.sequence(F.lit(0), F.size("_words") - 5), lambda i: F.xxhash64(*(F.get("_words", i + n) for n in range(5)))),
    )
    hashed = split.select(
        id_col,
        "_text",
        F.size("_words").cast("bigint").alias("n_words"),
        runs.alias("_runs"),
        F.filter("_lines", lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("_full_lines"),
        F.array_join(F.filter("_lines", lambda line: ~failing_line(line)), "\n").alias("clean_text"),
    )
    by_hash = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.withColumn("_ordered", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), by_hash))
    repeated = F.filter("_ordered", lambda x, i: (F.coalesce(F.get("_ordered", i - 1)["h"] == x["h"], F.lit(False))) | (F.coalesce(F.get("_ordered", i + 1)["h"] == x["h"], F.lit(False))))
    places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    n_repeat = F.aggregate(
        places,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda done, i: F.struct((i + 5).alias("end"), (done["n"] + 5 - F.greatest(F.lit(0), done["end"] - i)).alias("n")),
        lambda done: done["n"],
    )
    measured = ordered.select(
        id_col,
        "n_words",
        _without_blanks(F.col("_text")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("_full_lines") - F.size(F.array_distinct("_full_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(n_repeat, F.lit(0).cast("bigint")).alias("n_repeat_words"),
        "clean_text",
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    lost = F.col("word_chars") - _without_blanks(F.col("clean_text"))
    judged = measured.withColumns({"base_failed": failed, "lost_chars": lost}).withColumn(
        "kept", ~F.col("base_failed") & (100 * F.col("lost_chars") <= max_lost_percent * F.col("word_chars"))
    )
    return computed_once(judged)


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Per document, the measures behind its verdict, without its text."""
    return judge_documents(documents).drop("clean_text")


def cleaned_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines; columns and order of columns stay.

    ``text_col`` is cleaned and ``n_chars``, if there, counts it anew.
    """
    # The whole row goes along as a struct, so nothing has to be joined back.
    row = documents.select(F.struct("*").alias("_row"), F.col(text_col).alias("_source"))
    kept = judge_documents(row, "_row", "_source").where("kept")
    out = {name: F.col("_row")[name] for name in documents.columns}
    out[text_col] = F.col("clean_text")
    if "n_chars" in out:
        out["n_chars"] = F.length("clean_text").cast(documents.schema["n_chars"].dataType)
    return kept.select(*(value.alias(name) for name, value in out.items()))
