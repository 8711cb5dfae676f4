"""Quality rules for documents: a table of thresholds over ratios of a text's contents.

Measures and rules are built-in Spark expressions in one projection; no row leaves
the JVM and nothing is shuffled.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import read_documents

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5

# Very frequent words by language.
STOP_WORDS = {
    "en": "the of and to in is was for that with be have",
    "fr": "le la les de des et un une est que",
    "de": "der die das und ein eine von zu den ist",
    "es": "el los las y en es por con una del",
}

# Measure, least and greatest accepted value, and the number of words from which the rule applies.
RULES = (
    ("n_words", 10, inf, 0),
    ("mean_word_length", 2.0, 15.0, 10),
    ("symbol_ratio", 0.0, 0.3, 10),
    ("stop_word_ratio", 0.01, 1.0, 100),
    ("duplicate_line_ratio", 0.0, 0.5, 10),
    ("repeat_word_ratio", 0.0, 0.2, 10),
)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES, -1), lambda w: w != "")


def repeated_words(hashes: Column) -> Column:
    """Number of words inside windows of WINDOW words that occur twice or more, first ones included.

    ``hashes`` holds one hash a word.  Windows are sorted by their own hash, so equal
    ones stand side by side; the starts found, in order, cover at most WINDOW words each.
    """
    n = F.size(hashes) - (WINDOW - 1)

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bound(ordered, lambda s: _bound(F.array_sort(starts(s)), lengths))

    def starts(s: Column) -> Column:
        same = lambda j: F.get(s, j)["h"].eqNullSafe(F.get(s, j - 1)["h"]) | F.get(s, j)["h"].eqNullSafe(F.get(s, j + 1)["h"])
        return F.filter(F.transform(s, lambda w, j: F.when(same(j), w["i"])), lambda i: i.isNotNull())

    def lengths(at: Column) -> Column:
        each = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(each, F.lit(0), lambda a, x: a + x)

    windows = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    some = _bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)))
    return F.coalesce(F.when(n > 1, some), F.lit(0)).cast("long")


def measures(text: Column) -> Column:
    """Struct of the counts behind all rules; a null or empty text counts as no words."""

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(" ".join(STOP_WORDS.values()).split()))).cast("long").alias("n_stop_words"),
            _bound(F.transform(words, lambda w: F.xxhash64(w)), repeated_words).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0)
    return F.struct(
        _bound(_words(text), counted).alias("words"),
        _bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
    )


def judge_quality(docs: DataFrame, rules=RULES) -> DataFrame:
    """``docs`` with ``quality``: the measured counts, and ``failed``, the names of all broken rules.

    A null text is an empty one.  A document without words fails the rule on
    ``n_words``.  The rule on stop words leaves out texts whose ``lang`` is a language
    without a list of them; it applies where ``lang`` is null or no column.  Each row is
    judged by itself.  A column named quality is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    applies = {"stop_word_ratio": F.coalesce(lang.isin(list(STOP_WORDS)), F.lit(True))}

    def judged(m: Column) -> Column:
        words, lines = m["words"], m["lines"]
        n = F.greatest(words["n_words"], F.lit(1))
        values = {
            "n_words": words["n_words"],
            "mean_word_length": words["word_chars"] / n,
            "symbol_ratio": m["n_symbols"] / n,
            "stop_word_ratio": words["n_stop_words"] / n,
            "duplicate_line_ratio": (lines["n"] - lines["distinct"]) / F.greatest(lines["n"], F.lit(1)),
            "repeat_word_ratio": words["n_repeat_words"] / n,
        }
        broken = [
            F.when(applies.get(name, F.lit(True)) & (words["n_words"] >= since) & ~values[name].between(least, most), F.lit(name))
            for name, least, most, since in rules
        ]
        return F.struct(
            words["n_words"].alias("n_words"),
            words["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"),
            (lines["n"] - lines["distinct"]).cast("long").alias("n_dup_lines"),
            words["n_repeat_words"].alias("n_repeat_words"),
            words["n_stop_words"].alias("n_stop_words"),
            F.array_compact(F.array(*broken)).alias("failed"),
        )

    return docs.withColumn("quality", _bound(measures(text), judged))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its counts, whether it is too short or repeats itself too much, and the verdict of all rules."""
    judged = judge_quality(read_documents(spark, data_dir)).select("doc_id", "quality")
    quality = F.col("quality")
    failed = quality["failed"]
    too_short = quality["n_words"] < 10
    return judged.select(
        "doc_id",
        *[quality[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (too_short | (100 * quality["n_repeat_words"] > 20 * quality["n_words"])).alias("base_failed"),
        (F.size(failed) == 0).alias("kept"),
        F.array_join(failed, ",").alias("failed_rules"),
    )
