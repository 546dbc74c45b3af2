"""Benchmark questions in training texts, also with changed numbers, names and units.

Texts and questions are brought to templates: numbers, names and units become
typed placeholders.  Windows of a template's words are hashed and joined, once with
names as placeholders and once with names as plain words in lower case, since
in capitals or title case a name looks like any other word.
Where enough neighbouring windows of a question occur in a text in the same
order, the question is there.  Windows that differ in a number, name or unit
count only where what fills the placeholders agrees: a re-worded question
replaces each value by one other value throughout.  Everything is a DataFrame
operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.scratch import Scratch

UNITS = ("kg|g|mg|lb|lbs|oz|km|m|cm|mm|mi|ft|in|l|ml|s|sec|min|h|hr|hrs|kmh|mph|usd|eur|gbp|percent|meters|metres|miles|feet"
         "|inches|grams|kilograms|pounds|ounces|liters|litres|seconds|minutes|hours|days|weeks|months|years|dollars|euros|cents")
#: Marks a name, which keeps its own text behind it; the other stands for any name.
NAME, ANY_NAME = "¤", "*"
#: Most windows of questions that are sent to every task rather than exchanged.
SENT_WINDOWS = 1_000_000


def typed_words(text: Column) -> Column:
    """The words of a text, singly spaced, with names marked and numbers in one piece.

    A name is a capitalised word inside a sentence.
    """
    out = F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", "")
    out = F.regexp_replace(out, rf"(?<=[0-9])(?=(?i:{UNITS})(?![\p{{L}}\p{{N}}]))", " ")
    out = F.regexp_replace(out, r"(?<=[\p{L}\p{N},;] )(?=\p{Lu})", NAME)
    return F.trim(F.regexp_replace(out, rf"[^\p{{L}}\p{{N}}{NAME}]+", " "))


def _valued(words: Column) -> Column:
    """Typed words in lower case with each number and unit replaced by its placeholder; names stay, marked."""
    out = F.regexp_replace(words, r"(?<![^ ])[0-9]+(?![^ ])", "0")
    return F.lower(F.regexp_replace(out, rf"(?<=(?<![^ ])0 ){NAME}?(?i:{UNITS})(?![^ ])", "%"))


def _nameless(valued: Column) -> Column:
    """The same words with each name replaced by its placeholder."""
    return F.regexp_replace(valued, rf"{NAME}[^ ]*", ANY_NAME)


def _unmarked(words: Column) -> Column:
    return F.replace(words, F.lit(NAME), F.lit(""))


def _windows(words: Column, size: int, having: str = "") -> Column:
    """All windows of ``size`` words, in order, or those with a word that starts with ``having``."""
    held = rf"(?=(?:[^ {having}][^ ]*+ ){{0,{size - 1}}}+{having})" if having else ""
    return F.regexp_extract_all(words, F.lit(rf"(?:^| ){held}(?=([^ ]++(?: [^ ]++){{{size - 1}}}))"), F.lit(1))


def _placed(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Each window of each row with its place, its forms with and without names, and the typed words it stands for."""
    made = rows.select(key, typed_words(F.col("text")).alias("words")).withColumn("valued", _valued(F.col("words")))
    both = made.select(key, F.posexplode(F.arrays_zip(
        _windows(_nameless(F.col("valued")), size).alias("nameless"), _windows(F.col("valued"), size).alias("valued"),
        _windows(F.lower("words"), size).alias("words"))).alias("place", "window"))
    forms = F.array_distinct(F.array("window.nameless", _unmarked(F.col("window.valued"))))
    return both.select(key, "place", "window.words", F.explode(forms).alias("made")).filter(_telling("made", size))


def _telling(window: str, size: int) -> Column:
    """Whether at least half of a window's words are no placeholders."""
    return F.size(F.regexp_extract_all(window, F.lit(rf"(?<![^ ])[{ANY_NAME}0%](?![^ ])"), F.lit(0))) * 2 <= size


def find_leaks(docs: DataFrame, questions: DataFrame, window: int = 8, run: int = 5, id_col: str = "doc_id",
               text_col: str = "text", question_id: str = "item_id", question_text: str = "text") -> DataFrame:
    """Find the questions that each text contains.

    A question is contained when ``run`` of its windows of ``window`` words (or
    all it has, if fewer) stand in the text at the same distance from each
    other.  Windows with the same words always count; those with changed values
    count only if no value in their placeholders is replaced by two others.
    Questions of fewer than ``window`` words are too short to tell.  Returns
    one row per text and question found: both ids, ``windows`` (most
    matching windows at one distance), ``share`` (of the question's windows)
    and ``changed`` (whether any value differs).  Null texts, null ids and
    empty tables find nothing; repeated rows are found once.
    """
    scratch = Scratch(docs.sparkSession, "leaks")
    items = questions.select(F.col(question_id).alias("item"), F.col(question_text).alias("text")).dropna().distinct()
    known = scratch.keep(_placed(items, "item", window).select(
        "item", F.col("place").alias("item_place"), F.col("words").alias("item_words"), F.xxhash64("made").alias("hash")))
    hashes = scratch.keep(known.select("hash").distinct())
    count = known.count()
    sent = F.broadcast if count <= SENT_WINDOWS else lambda df: df
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).dropna()
    # First the texts with any window of a question, then only those in detail.
    valued = texts.select("doc", _valued(typed_words(F.col("text"))).alias("valued"))
    forms = F.concat(_windows(_nameless(F.col("valued")), window), _windows(F.col("valued"), window, NAME))
    met = valued.select("doc", F.explode(forms).alias("made")).select(
        "doc", F.xxhash64(_unmarked(F.col("made"))).alias("hash")).join(sent(hashes), "hash")
    few = scratch.keep(met.groupBy("doc").agg(F.count("*").alias("met")))
    near = _placed(texts.join(few, "doc", "left_semi"), "doc", window).withColumn("hash", F.xxhash64("made"))
    pairs = near.join(sent(known), "hash").select(
        "doc", "item", (F.col("place") - F.col("item_place")).alias("distance"), "item_place",
        _unmarked(F.col("words")).alias("words"), "item_words")
    words = F.arrays_zip(F.split("item_words", " ").alias("a"), F.split("words", " ").alias("b"))
    slots = F.filter(words, lambda w: w["a"].rlike(rf"^(?:{NAME}|[0-9]+$)"))
    differs = F.col("words") != _unmarked(F.col("item_words"))
    aligned = pairs.groupBy("doc", "item", "distance").agg(
        F.count_distinct("item_place").alias("all"), F.count_distinct(F.when(~differs, F.col("item_place"))).alias("same"),
        F.array_distinct(F.flatten(F.collect_set(F.when(differs, slots)))).alias("slots"))
    agrees = F.size(F.array_distinct("slots.a")) == F.size("slots")
    total = known.groupBy("item").agg(F.count_distinct("item_place").alias("total"))
    return (
        aligned.withColumn("windows", F.when(agrees, F.col("all")).otherwise(F.col("same")))
        .join(total, "item").filter(F.col("windows") >= F.least(F.lit(run), F.col("total")))
        .groupBy("doc", "item").agg(
            F.max("windows").alias("windows"), F.max(F.col("windows") / F.col("total")).alias("share"),
            F.min(F.col("all") > F.col("same")).alias("changed"))
        .select(F.col("doc").alias(id_col), F.col("item").alias(question_id), "windows", "share", "changed")
    )
