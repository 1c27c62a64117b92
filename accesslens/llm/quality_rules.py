"""Rule-based quality filter: a table of thresholds compiled to one projection.

Each rule names a measure of the text and the range it must lie in. All
measures are built-in Spark expressions (no Python runs per document), and
every text is measured whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import WORD, bind
from accesslens.sources.tables import read_table

SYMBOL = "[#*$%&|<>]"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "with",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "que",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "im",
    "el", "los", "las", "del", "y", "se", "por", "con", "una", "para",
]


@dataclass(frozen=True)
class Rule:
    """``measure`` (a column of :func:`measures`) must lie in [least, most]."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", most=0.1),
    Rule("capital_share", most=0.5),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.5),
)
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """How many of ``words`` (an array) lie in a run of ``window`` words that
    the array holds at least twice, the first occurrence included.

    Most texts have no repeated run, which the hashes of the runs tell. For the
    others the hashes are sorted with their positions, and neighbours that hold
    the same words are repeats. Each repeat, in order of position, then adds
    the words not yet covered.
    """
    run = lambda w, at: [F.get(w, at + j) for j in range(window)]
    hashes = lambda w: F.slice(F.transform(w, lambda _, i: F.xxhash64(*run(w, i))), F.lit(1),
                               F.greatest(F.size(w) - (window - 1), F.lit(0)))

    def positions(w: Column, s: Column) -> Column:
        def same(x: Column, y: Column) -> Column:
            equal = reduce(lambda a, b: a & b,
                           [a == b for a, b in zip(run(w, x["at"]), run(w, y["at"]))])
            return F.when(x["hash"] == y["hash"], equal).otherwise(False)

        twin = lambda x, i: (F.coalesce(same(x, F.get(s, i - 1)), F.lit(False))
                             | F.coalesce(same(x, F.get(s, i + 1)), F.lit(False)))
        return F.sort_array(F.transform(F.filter(s, twin), lambda x: x["at"]))

    def covered(w: Column, h: Column) -> Column:
        by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(
            bind(by_hash, lambda s: positions(w, s)), start,
            lambda a, at: F.struct(
                at.alias("last"),
                (a["total"] + F.least(F.lit(window), at - a["last"])).alias("total")),
            lambda a: a["total"])

    return bind(hashes(words), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(words, h)))


def measures(text: Column) -> Column:
    """A struct of everything the rules look at, for one text (null: no words)."""
    text = F.coalesce(text, F.lit(""))
    stop_words = [*STOP_WORDS, *map(str.capitalize, STOP_WORDS), *map(str.upper, STOP_WORDS)]

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_window_words(w).alias("n_repeat_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            F.size(F.filter(w, lambda x: x.isin(stop_words))).alias("n_stop_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    return F.struct(
        bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words).alias("words"),
        bind(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"))


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """One boolean over the measure columns: every rule holds."""
    checks = [F.lit(True)]
    for r in rules:
        if r.least is not None:
            checks.append(F.col(r.measure) >= r.least)
        if r.most is not None:
            checks.append(F.col(r.measure) <= r.most)
    return reduce(lambda a, b: a & b, checks)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its measures and the verdict ``kept``.

    ``base_failed`` marks texts of fewer than 50 words, or with over half of
    the words inside repeated three-word runs; they are never kept. A null or
    empty text has no words, so it fails. Rows are judged one by one: repeated
    rows get equal verdicts, an empty table gives an empty result, and columns
    other than doc_id and text are ignored.
    """
    per_word = lambda n: F.col(n) / F.greatest(F.col("n_words"), F.lit(1))
    m = docs.select("doc_id", measures(F.col("text")).alias("m"))
    flat = m.select("doc_id", "m.words.n_words", "m.words.word_chars", "m.n_symbols",
                    "m.lines.n_dup_lines", "m.words.n_repeat_words", "m.words.n_stop_words",
                    "m.lines.n_lines", "m.n_capitals")
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    rated = flat.withColumns({
        "base_failed": failed,
        "mean_word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "stop_word_share": per_word("n_stop_words"),
        "capital_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))})
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & compile_rules(rules)).alias("kept"),
        "mean_word_length", "symbols_per_word", "stop_word_share", "capital_share",
        "duplicate_line_share")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_rules(read_table(spark, folder, "documents"))
