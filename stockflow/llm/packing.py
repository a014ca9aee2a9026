"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into pieces of at most the sequence length.  A histogram of the
piece lengths (never more entries than the sequence length) is packed on the
driver: lengths are placed longest first, each into the emptiest sequences that
have room, many equal sequences at once.  Pieces then find their place by their
rank among the pieces of the same length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.textblocks import text_bytes
from stockflow.llm.word_vocabulary import WordVocabulary
from stockflow.session import materialize

#: Pieces of one length are ranked in groups of about so many.
RANK_GROUP = 5_000


class WordEncoder:
    """Token ids of whole texts for a vocabulary that never joins words across white space."""

    def __init__(self, path: str, remembered: int = 250_000):
        self.vocabulary, self.limit = WordVocabulary(path), remembered
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        words = [t.split() for t in texts]
        if len(self.known) > self.limit:
            self.known = dict(islice(self.known.items(), self.limit // 2))  # frequent words come early
        new = list({w for ws in words for w in ws if w not in self.known})
        ids, lengths = self.vocabulary.encode(new)
        data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(lengths)).tolist()
        self.known.update((w, data[a:b]) for w, a, b in zip(new, [0, *ends], ends))
        look = self.known.__getitem__
        return [b"".join(map(look, ws)) for ws in words]


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that it knows the frequent words."""
    return WordEncoder(path)


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = 2_048, end_id: int = 1) -> DataFrame:
    """One row per piece: where it starts in its document, its length and its ids' checksum."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            ids, texts, out = batch.column("doc_id").to_pylist(), batch.column("text"), []
            for at in range(0, len(texts), 256):
                for doc, tokens in zip(ids[at:at + 256], encoder.encode(texts.slice(at, 256).to_pylist())):
                    tokens += end
                    total = len(tokens) // 4
                    for start in range(0, total, length):
                        piece = tokens[4 * start:4 * (start + length)]
                        out.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = zip(*out) if out else [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes("text").alias("text"))
            .mapInArrow(run, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"))


def place_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack a histogram of lengths; (length, first rank, past last rank, first sequence, offset).

    The pieces of that length with ranks in the range go to consecutive sequences
    from the first one on, at that offset.
    """
    placed, sequences = [], 0
    free: list[tuple[int, int, int]] = []  # (-room, first sequence, how many)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if not free or -free[0][0] < length:
                more = -(-left // (capacity // length))
                heapq.heappush(free, (-capacity, sequences, more))
                sequences += more
            room, first, many = heapq.heappop(free)
            used = min(left, many)
            placed.append((length, rank, rank + used, first, capacity + room))
            if -room > length:
                heapq.heappush(free, (room + length, first, used))
            if used < many:
                heapq.heappush(free, (room, first + used, many - used))
            rank, left = rank + used, left - used
    return placed


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2_048, end_id: int = 1) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences of ``length`` tokens.

    Null and empty texts hold only the end id.  Repeated rows are packed as often as
    they occur.  An empty table gives no rows.  Sequences are numbered from 0.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_pieces(docs, tokenizer, length, end_id))
    # At most `length` rows, whatever the number of documents.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(
        place_lengths(counts, length),
        "length bigint, first_rank bigint, past_rank bigint, first_sequence bigint, offset bigint")
    groups = max(1, -(-sum(counts.values()) // RANK_GROUP))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = (grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(
                  Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_n"))
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "start", "ids_crc32")
    ranked = (grouped.withColumn("_rank", F.row_number().over(order) - 1)
              .join(before, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    # The number of places depends on the sequence length alone.
    return (ranked.join(F.broadcast(places), "length")
            .where((F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("past_rank")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + F.col("_rank") - F.col("first_rank")).alias("sequence_id"), "offset"))
