"""Prepares a document corpus for training: filter, deduplicate, mix and pack.

``STAGES`` lists the stages in order.  Each takes (spark, docs, source_dir) and returns a
DataFrame, which ``run`` writes as Parquet and reads again for the next one.  All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.jaccard_join import similar_groups
from stockflow.llm.jobs import read, tokenizer_file
from stockflow.llm.mixing import mix_sources
from stockflow.llm.packing import pack_documents
from stockflow.llm.substring_dedup import remove_repeats
from stockflow.llm.textblocks import whole_row
from stockflow.llm.toxicity import fit_toxicity, score_toxicity
from stockflow.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    model = fit_toxicity(docs, read(spark, source_dir, "labels"))
    return score_toxicity(docs, model).where(~F.col("toxic")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; word shingles of five, 0.8 or more.

    Documents are told apart by id and text together, so missing and repeated ids link
    nothing.  A null id counts as larger than any other.
    """
    key = F.xxhash64(docs["doc_id"], F.coalesce(docs["text"], F.lit(""))).alias("_key")
    groups = (similar_groups(docs.select(key.alias("doc_id"), "text"), size=5, percent=80)
              .select(F.col("doc_id").alias("_key"), "component_id").distinct())
    ids = docs.select(key, docs["doc_id"].alias("_id")).distinct()
    first = (groups.join(ids, "_key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_key")).alias("_first")).select("_first._key"))
    rows = docs.select(whole_row(docs), key)
    return rows.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a text may end up empty."""
    kept = remove_repeats(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return kept.select(*[changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share."""
    return (mix_sources(docs).where("copies > 0")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all pieces in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; stage results stay in the working folder."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
