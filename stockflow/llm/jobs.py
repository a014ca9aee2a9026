"""The operators applied to whole tables of a source folder.

Each job takes (spark, source_dir) and reads ``documents``, ``pages``, ``labels`` or
``embeddings`` there.  Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.extraction import extract_main_text
from stockflow.llm.fewest_sequences import pack_tightly
from stockflow.llm.jaccard_join import similar_groups
from stockflow.llm.language_model import score_texts
from stockflow.llm.manifest import prove_documents
from stockflow.llm.mixing import mix_sources
from stockflow.llm.nearest import nearest_neighbours
from stockflow.llm.packing import pack_documents
from stockflow.llm.quality import judge_quality
from stockflow.llm.substring_dedup import remove_repeats
from stockflow.llm.textblocks import WORD_PATTERN
from stockflow.llm.token_counts import count_tokens
from stockflow.llm.toxicity import fit_toxicity, score_toxicity
from stockflow.llm.whitening import whiten


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id's digits."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document by a model of the labelled ones outside the held-out fold."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read(spark, source_dir, "labels"), fold(4) != 2)
    return (score_toxicity(docs, model, keep=["doc_id"]).select("row.doc_id", "toxicity", "toxic")
            .select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                    F.col("toxic").cast("int").alias("predicted")))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read(spark, source_dir, "pages"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document, beside that of plain word counts."""
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    return (score_texts(read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), fold(7) != 2)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words the mix takes of each document, with its source's size and target."""
    docs = read(spark, source_dir, "documents")
    docs = docs.select("doc_id", "source", "text")
    return (mix_sources(docs, keep=["doc_id"])
            .select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return pack_documents(read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left of every document."""
    kept = remove_repeats(read(spark, source_dir, "documents").select("doc_id", "text"))
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(F.concat_ws(" ", words), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(read(spark, source_dir, "documents"))


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read(spark, source_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read(spark, source_dir, "documents"), read(spark, source_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "target_score")


def fewest_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in as few sequences of 2,048 tokens as possible."""
    return pack_tightly(read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle proofs of all documents; about a seventh are tampered with, to see that their proofs fail."""
    return prove_documents(read(spark, source_dir, "documents"), fold(7) == 0)


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the leading components, scaled to unit variance; a row per component."""
    return (whiten(read(spark, source_dir, "embeddings"))
            .select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "n", "deviation", "explained", "identity_error")
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                    F.col("explained")[F.col("at")].alias("explained"), "identity_error"))
