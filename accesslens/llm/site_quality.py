"""Quality classifier that weighs each document against its site.

A logistic regression over words, their stems and the look of the text gives each
document its own evidence. Sites and the paths below them tell more: the mean
verdict on a path is shrunk toward its host's, and the host's toward the mean
of the corpus, the more the fewer documents there are (hierarchical empirical
Bayes: the strength of each prior comes from the spread between the groups).
The final log-odds are the document's own plus what its path adds.

The model is fitted on a bounded sample of labelled documents; the group
statistics cover all documents. A host or path is summed up before the
shuffle, so one that holds a third of the corpus is no burden.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.common import bind, stored
from accesslens.sources.tables import read_table

MOST_LABELLED = 20_000
FEATURES = 1 << 17
STEM_LETTERS = 4
# White space, punctuation and other ASCII characters that are no letter or digit.
BETWEEN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"
# Scripts written without spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
THRESHOLD = 0.5


def traits(text: Column) -> Column:
    """What the classifier sees of a text: its words, their first letters
    (which forms of a word share), the letter pairs of scripts that don't put
    spaces between words, and how many symbols, capitals and different words
    there are, in tenths."""
    text = F.coalesce(text, F.lit(""))
    tenths = lambda name, part, whole: F.concat(
        F.lit(f" {name} "), F.least(F.lit(10), F.floor(10 * part / F.greatest(whole, F.lit(1)))).cast("string"))

    def of(found: Column) -> Column:
        different = found["different"]
        stems = F.transform(different, lambda w: F.concat(F.substring(w, 1, STEM_LETTERS), F.lit("*")))
        return F.concat(different, F.array_distinct(stems), F.array_distinct(found["pairs"]), F.array(
            tenths("symbols", F.regexp_count(text, F.lit(r"[!-+/-@\[-`{-~]")), found["words"]),
            tenths("capitals", F.regexp_count(text, F.lit("[A-Z]")), F.length(text)),
            tenths("different", F.size(different), found["words"])))

    pairs = F.regexp_extract_all(text, F.lit(f"(?=([{UNSPACED}]{{2}}))"), F.lit(1))
    words = lambda w: F.struct(F.size(w).alias("words"), F.array_distinct(w).alias("different"), pairs.alias("pairs"))
    return bind(bind(F.split(F.lower(text), BETWEEN_WORDS, -1), words), of)


def fit_evidence(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> PipelineModel | None:
    """Fit the document classifier on at most ``most`` labelled documents,
    chosen by a hash of their id. Good means quality 1 and not toxic; labels
    with a null are left out. Without both good and bad examples there is
    nothing to learn, and the result is None."""
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")
    sample = (labels.dropna(subset=["doc_id", "quality", "toxic"]).select("doc_id", good.alias("label"))
              .orderBy(F.xxhash64("doc_id"), "label").limit(most))
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    hashing = HashingTF(inputCol="traits", outputCol="features", numFeatures=FEATURES, binary=True)
    rows = hashing.transform(stored(chosen.select("label", traits(F.col("text")).alias("traits")), "labelled"))
    if rows.select("label").distinct().count() < 2:
        return None
    fitted = LogisticRegression(maxIter=40, regParam=0.0001, standardization=False).fit(rows)
    return PipelineModel([hashing, fitted])


def add_evidence(rows: DataFrame, model: PipelineModel | None, text: str) -> DataFrame:
    """``rows`` with ``evidence``: the log-odds that the text is good."""
    if model is None:
        return rows.withColumn("evidence", F.lit(0.0))
    scored = model.transform(rows.withColumn("traits", traits(F.col(text))))
    return (scored.withColumn("evidence", vector_to_array("rawPrediction")[1])
            .drop("traits", "features", "rawPrediction", "probability", "prediction"))


def prior_strength(groups: DataFrame) -> tuple[float, float]:
    """The mean verdict, and how many documents the prior of a group counts
    for: much if the groups (n, good) differ little beyond chance."""
    n, good = F.col("n"), F.col("good")
    total, rate, squares, count = groups.agg(
        F.sum("n"), F.sum("good") / F.sum("n"), F.sum(good * good / n), F.count("*")).first()
    if not total or count < 2 or not 0 < rate < 1:
        return (0.5 if rate is None else rate), 1.0
    between = (squares - total * rate * rate - (count - 1) * rate * (1 - rate)) / total
    return rate, max(1.0, rate * (1 - rate) / between - 1) if between > 0 else 1e6


def judge(scored: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a document is good, to rows with
    evidence, host and path. Null hosts and paths are groups of their own."""
    p = 1 / (1 + F.exp(-F.col("evidence")))
    paths = stored(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(p).alias("good")), "site-paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    rate, host_prior = prior_strength(hosts)
    _, path_prior = prior_strength(paths)
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    of_host = hosts.select(F.col("host").alias("h"),
                           ((F.col("good") + host_prior * rate) / (F.col("n") + host_prior)).alias("host_rate"))
    shrunk = (F.col("good") + path_prior * F.col("host_rate")) / (F.col("n") + path_prior)
    shrunk = F.least(F.greatest(shrunk, F.lit(1e-6)), F.lit(1 - 1e-6))
    lift = (paths.join(of_host, F.col("host").eqNullSafe(F.col("h")))
            .select(F.col("host").alias("h"), F.col("path").alias("p"),
                    (F.ln(shrunk / (1 - shrunk)) - math.log(rate / (1 - rate))).alias("lift")))
    same = F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p"))
    return (scored.join(lift, same)
            .withColumn("score", 1 / (1 + F.exp(-F.col("evidence") - F.col("lift")))).drop("h", "p", "lift"))


def rate_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """One row per document: doc_id, evidence (log-odds from its text alone),
    score (with what its host and path add) and kept.

    ``host`` and ``path`` name the columns of the site and of the part of it.
    Null and empty texts are judged like others, by having no words. Repeated
    rows get equal scores; without labels nothing is rejected.
    """
    rows = docs.select("doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path"))
    scored = stored(add_evidence(rows, fit_evidence(docs, labels), "text").drop("text"), "evidence")
    return judge(scored).select("doc_id", "evidence", "score", (F.col("score") >= THRESHOLD).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` without the documents that :func:`rate_documents` would reject,
    all their columns and repeated rows kept."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(host).alias("host"), F.col(path).alias("path"))
    scored = stored(add_evidence(rows, fit_evidence(docs, labels), "doc.text"), "evidence")
    return judge(scored).where(F.col("score") >= THRESHOLD).select("doc.*")


def run_rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document, learned from the labelled ones."""
    return rate_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
