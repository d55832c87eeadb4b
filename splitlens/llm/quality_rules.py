"""Quality rules as one projection of built-in expressions.

``RULES`` is a table of ratios and the range each must lie in. It is compiled into Spark
expressions over one set of counts per text, so a corpus is judged while it is scanned:
no shuffle, no user functions.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text counts as empty. An empty text has no words, fails the base rule on
length, and its ratios are 0. Rows are independent, so repeated ids and extra columns don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Frequent function words of the corpus languages.
STOP_WORDS = (
    "the be to of and that have with in is it for on as was at by this are",
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "de la le et les des en un du une que est pour qui dans par sur pas au il",
    "el que y a los se del las por con una su para al lo como",
)

# Rule, numerator, denominator, least and most.
RULES = (
    ("word length", "word_chars", "n_words", 2.0, 15.0),
    ("symbols per word", "n_symbols", "n_words", 0.0, 0.3),
    ("stop words", "n_stop_words", "n_words", 0.02, 1.0),
    ("repeated lines", "n_dup_lines", "n_lines", 0.0, 0.5),
    ("words in capitals", "n_capital_words", "n_words", 0.0, 0.5),
    ("same word again", "n_echoes", "n_words", 0.0, 0.3),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _shifted(array: Column, by: int) -> Column:
    """The array without its first ``by`` elements."""
    return F.slice(array, by + 1, F.greatest(F.size(array) - by, F.lit(0)))


def window_hashes(hashes: Column) -> Column:
    """A hash of each run of ``WINDOW`` words, from hashes of runs of 2, 4 and 8."""
    joined = lambda step: lambda runs: F.zip_with(runs, _shifted(runs, step), lambda a, b: F.xxhash64(a, b))
    for step in (1, 2, 4):
        hashes = _let(hashes, joined(step))
    return _let(hashes, lambda runs: F.slice(runs, 1, F.greatest(F.size(runs) - (WINDOW - 1), F.lit(0))))


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window that the text holds twice or more, given hashes of all windows.

    Only texts with such windows go further than counting distinct ones. Their windows are
    sorted, so that equal ones are neighbours. The places of these, in order, each add
    the words that the place before hasn't covered.
    """
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def places(ordered: Column) -> Column:
        same_as_next = F.zip_with(ordered, _shifted(ordered, 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(same_as_next, lambda x: x.isNotNull()))))

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, _shifted(at, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, _let(_let(ordered, places), covered)).otherwise(0)


def counts(text: Column) -> Column:
    """A struct of all counts that the rules use."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    stop_words = {w for language in STOP_WORDS for w in language.split()}
    stop_words = sorted(stop_words | {w.capitalize() for w in stop_words})
    tally = lambda array, test: F.size(F.filter(array, test))
    by_word = lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        tally(w, lambda x: x.isin(stop_words)).alias("n_stop_words"),
        _let(F.transform(w, lambda x: F.xxhash64(x)), by_hash).alias("hashed"),
    )
    by_hash = lambda h: F.struct(
        _let(window_hashes(h), repeated_words).alias("n_repeat_words"),
        (F.size(h) - F.size(F.filter(h, lambda x, i: (i == 0) | (x != h[F.greatest(i - 1, F.lit(0))])))).alias("n_echoes"),
    )
    by_line = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    return F.struct(
        _let(words, by_word).alias("words"),
        _let(lines, by_line).alias("lines"),
        F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")).alias("n_symbols"),
        F.regexp_count(text, F.lit("\\p{Lu}{2,}+")).alias("n_capital_words"),
    )


def judged(docs: DataFrame, rules=RULES) -> DataFrame:
    """(doc_id, counts, base_failed, kept, failed_rules) of every row of ``docs`` (doc_id, text)."""
    found = docs.select("doc_id", counts(F.col("text")).alias("c")).select("doc_id", "c.words.*", "c.lines.*", "c.n_symbols", "c.n_capital_words")
    found = found.select("*", "hashed.*").drop("hashed")
    names = [c for c in found.columns if c != "doc_id"]
    found = found.select("doc_id", *(F.col(c).cast("bigint") for c in names))
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    failed = F.array_compact(
        F.array(*(F.when(~ratio(part, whole).between(least, most), F.lit(name)) for name, part, whole, least, most in rules))
    )
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    found = found.select("*", base.alias("base_failed"), failed.alias("failed_rules"))
    return found.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_rules(spark, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_capital_words", "n_echoes", "failed_rules",
    )
