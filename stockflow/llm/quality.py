"""Document quality from simple counts and a comparison of n-gram distributions.

Everything here is a DataFrame expression.  Words and pairs of words fall into a fixed
number of hash buckets.  A document is scored by how much likelier its buckets are in
trusted text than in the whole corpus, averaged over its length.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
WINDOW = 5
#: Mean log-likelihood ratio below which a text is unlike the trusted ones.
THRESHOLD = -0.2
_SPACES = " \t\n\x0b\x0c\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Runs of letters and digits, and runs of other characters between spaces.
_PIECES = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE_RUN))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used there."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows that occur twice or more."""
    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    def repeated(placed: Column) -> Column:
        same = F.filter(placed, lambda x, k: F.coalesce(x["h"] == F.get(placed, k - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(placed, k + 1)["h"], F.lit(False)))
        return _let(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    def compared(spans: Column) -> Column:
        return F.when(F.size(F.array_distinct(spans)) == F.size(spans), F.lit(0)).otherwise(
            _let(F.sort_array(F.transform(spans, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), repeated))

    return _let(F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
                            lambda x, i: F.xxhash64(x, *[F.get(words, i + k) for k in range(1, WINDOW)])), compared)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Windows are compared by a 64-bit hash.  Null texts have zero of everything.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.btrim(x, F.lit(_SPACES)) != "")
    counted = _let(_words(body), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    return (docs.withColumn("_counted", counted)
            .withColumn("n_words", F.col("_counted.n").cast("bigint"))
            .withColumn("word_chars", F.length(F.translate(body, _SPACES, "")).cast("bigint"))
            .withColumn("n_symbols", (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("bigint"))
            .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))
            .withColumn("n_repeat_words", F.col("_counted.repeated").cast("bigint"))
            .drop("_counted"))


def _buckets(pieces: Column) -> Column:
    """Hash buckets of the single pieces and of the pairs of neighbours."""
    single = F.transform(pieces, lambda x: F.pmod(F.hash(x), F.lit(BUCKETS)))
    pairs = F.transform(pieces, lambda x, i: F.pmod(F.hash(x, F.get(pieces, i + 1)), F.lit(BUCKETS)))
    return F.concat(single, pairs)


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each bucket: trusted documents against all documents.

    ``trusted`` holds a bounded number of ``doc_id``; the counts cover all documents.
    Without trusted text all weights are 0.
    """
    marked = (docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"))
              .join(F.broadcast(trusted.select("doc_id", F.lit(1).alias("_trusted"))), "doc_id", "left"))
    rows = (marked.withColumn("_pieces", F.regexp_extract_all("text", F.lit(_PIECES), F.lit(0)))
            .select("_trusted", F.explode(_buckets(F.col("_pieces"))).alias("bucket"))
            .groupBy("bucket").agg(F.count("*").alias("n"), F.count("_trusted").alias("t"))
            .collect())  # one row per bucket
    total, target = sum(r["n"] for r in rows), sum(r["t"] for r in rows)
    weights = [0.0] * BUCKETS
    for r in rows if target else ():
        weights[r["bucket"]] = (math.log((r["t"] + 1) / (target + BUCKETS))
                                - math.log((r["n"] + 1) / (total + BUCKETS)))
    return weights


def with_score(docs: DataFrame, weights: list[float], text: str = "text") -> DataFrame:
    """Add ``target_score``, the mean weight of the text's buckets; 0 for an empty text."""
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    pieces = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_PIECES), F.lit(0))
    mean = _let(_let(pieces, _buckets), lambda b: F.try_divide(
        F.aggregate(b, F.lit(0.0), lambda total, k: total + F.get(table, k)), F.size(b)))
    return docs.withColumn("target_score", F.coalesce(mean, F.lit(0.0)))


def judge_quality(docs: DataFrame, labels: DataFrame, trusted_rows: int = 20_000,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Counts, ``base_failed``, ``target_score`` and ``kept`` for every document.

    The trusted text is that of at most ``trusted_rows`` documents labelled as good, picked
    by a hash of their id.  A document fails the base rules with fewer than 10 words or with
    over a fifth of its words in repeated windows; otherwise it is kept if its score reaches
    ``threshold``.  Null texts count as empty and fail.  Repeated rows give a row each.
    """
    trusted = (labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows))
    weights = bucket_weights(docs, trusted)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (with_score(with_counts(docs.select("doc_id", "text")), weights)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("target_score") >= threshold))
            .drop("text"))
