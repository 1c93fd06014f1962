"""Keep or reject texts by a table of thresholds, in one Spark projection.

Every measure is a built-in function of the text, so the whole table compiles
into a single pass over the documents with no shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import WORD, read, whole_text

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the a an and of to in is it that for on with as was by be this are from or at "
    "der die das und ist in den zu nicht mit von ein eine für auf im dem des sich als auch "
    "le la les un une de des et est en que qui dans pour pas sur du au avec ce "
    "el los las y en con por para una su no se lo del"
).split()

# measure, least and greatest value that a kept text may have
RULES = (
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.04, None),
    ("dup_line_share", None, 0.5),
)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeats(words: Column) -> Column:
    """How many words lie in runs of 8 words that the text holds twice or more."""
    codes = F.transform(words, lambda w: F.xxhash64(w))
    runs = _with(codes, lambda c: F.transform(F.sequence(F.lit(0), F.size(c) - REPEAT_WINDOW), lambda i: F.xxhash64(*(F.get(c, i + k) for k in range(REPEAT_WINDOW)))))

    def covered(runs: Column) -> Column:
        in_order = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        met_again = _with(in_order, lambda s: F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["run"] == x["run"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["run"] == x["run"], F.lit(False))))
        starts = F.sort_array(F.transform(met_again, lambda x: x["at"]))
        none = F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("words"))
        step = lambda seen, at: F.struct(at.alias("last"), (seen["words"] + F.least(F.lit(REPEAT_WINDOW), at - seen["last"])).alias("words"))
        return F.aggregate(starts, none, step, lambda seen: seen["words"])

    repeats = _with(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) > REPEAT_WINDOW, repeats).otherwise(0)


def _measures(text: Column) -> Column:
    """One struct of counts; the text is split into words once."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    long = lambda c, name: c.cast("long").alias(name)
    of_words = _with(
        words,
        lambda w: F.struct(
            long(F.size(w), "n_words"),
            long(F.length(F.array_join(w, "")), "word_chars"),
            long(F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))), "n_stop_words"),
            long(_words_in_repeats(w), "n_repeat_words"),
        ),
    )
    of_lines = _with(lines, lambda x: F.struct(long(F.size(x), "n_lines"), long(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines")))
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), long(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")), "n_symbols"))


def apply_quality_rules(documents: DataFrame, rules: tuple = RULES) -> DataFrame:
    """The documents with their measures and the verdict of the threshold table.

    ``base_failed`` is true for fewer than 20 words, or if over 30% of them lie
    in runs of 8 words that the text repeats. ``kept`` needs every ratio of
    ``rules`` inside its bounds as well. A missing or empty text has no words
    and fails. Every input row comes back once; measures replace input columns
    of the same name.
    """
    counts = ("n_words", "word_chars", "n_stop_words", "n_repeat_words")
    wide = documents.withColumn("_m", _measures(whole_text()))
    wide = wide.withColumns({c: F.col("_m.words")[c] for c in counts} | {c: F.col("_m.lines")[c] for c in ("n_lines", "n_dup_lines")} | {"n_symbols": F.col("_m.n_symbols")}).drop("_m")
    n_words = F.greatest("n_words", F.lit(1))
    ratios = {
        "mean_word_chars": F.col("word_chars") / n_words,
        "symbols_per_word": F.col("n_symbols") / n_words,
        "stop_word_share": F.col("n_stop_words") / n_words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    bounds = [ratios[name] >= low for name, low, _ in rules if low is not None] + [ratios[name] <= high for name, _, high in rules if high is not None]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return wide.withColumns(ratios | {"base_failed": failed}).withColumn("kept", reduce(lambda a, b: a & b, bounds, ~F.col("base_failed")))


def passing(documents: DataFrame, rules: tuple = RULES) -> DataFrame:
    """The documents that the threshold table keeps; columns stay as they are."""
    rows = documents.select("text", F.struct("*").alias("_row"))
    return apply_quality_rules(rows, rules).where("kept").select("_row.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = apply_quality_rules(read(spark, root, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_chars", "symbols_per_word", "stop_word_share", "dup_line_share",
    )
