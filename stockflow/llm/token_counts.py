"""Exact token counts of texts of any length with a byte-level BPE vocabulary.

Such a vocabulary splits a text into pieces before it merges bytes, and a piece
depends only on the text from its own start on.  Two encodings that both start a
piece at the same place therefore agree on all that follows.  Huge texts are
encoded in overlapping chunks and spliced at such a place; an overlap without one
is widened.  Between texts, most space-delimited pieces repeat, so their counts
are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A space starts a piece if a character other than white space follows it.
_CUT = re.compile(r"(?= \S)")
_NO_CUT = re.compile(r" (?:\s|\Z)")


class TokenCounter:
    """Counts the tokens that a ``tokenizers`` file gives for whole texts."""

    def __init__(self, path: str, chunk_chars: int = 65_536, overlap_chars: int = 1_024,
                 remembered: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap, self.limit = chunk_chars, overlap_chars, remembered
        self.known: dict[str, int] = {}
        # An added token may be longer than the space-delimited piece around it.
        self.longest_special = max([0, *(len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())])
        self.plain = not any(" " in t.content for t in self.tokenizer.get_added_tokens_decoder().values())

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of several texts, without begin, end or padding tokens."""
        parts: list[list[str] | None] = []
        for text in texts:
            if len(text) > self.chunk:
                parts.append(None)
            elif not self.plain or _NO_CUT.search(text):
                parts.append(_CUT.split(text) if self.plain else [text])
            else:
                first, *rest = text.split(" ")
                parts.append([first, *[" " + x for x in rest]])
        if len(self.known) > self.limit:
            self.known = dict(islice(self.known.items(), self.limit // 2))  # frequent pieces come early
        new = list({x for p in parts if p for x in p if x not in self.known})
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded)))
        look = self.known.__getitem__
        return [self.count_long(t) if p is None else sum(map(look, p)) for t, p in zip(texts, parts)]

    def count_long(self, text: str) -> int:
        """Token count of one text by overlapping chunks."""
        total, start, size = 0, 0, self.chunk
        left = self._pieces(text[:size])
        while start + size < len(text):
            overlap = self.overlap
            while True:
                # The last pieces of a chunk may be cut short, so they don't count as proof.
                trusted = start + size - 2 * self.longest_special - 2
                begin = start + size - overlap
                if begin <= start:  # no common boundary at all: take a longer chunk
                    size *= 2
                    left = self._pieces(text[start:start + size])
                    break
                right = self._pieces(text[begin:begin + self.chunk])
                starts = {begin + at: tokens for at, tokens in right}
                # Only a boundary before another whole piece of the left chunk is certain.
                common = [(start + at, tokens) for at, tokens in left[1:-2]
                          if start + at < trusted and start + at in starts and start + at > begin]
                if common:
                    splice, before = common[0]
                    total += before
                    skipped = starts[splice]
                    left = [(begin + at - splice, tokens - skipped) for at, tokens in right if begin + at >= splice]
                    size, start = min(begin + self.chunk, len(text)) - splice, splice
                    break
                overlap *= 2
        return total + left[-1][1]

    def _pieces(self, text: str) -> list[tuple[int, int]]:
        """(start, tokens before it) of every piece; last, the end with all tokens."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        out, last = [], None
        for k, (word, span) in enumerate(zip(encoding.word_ids, encoding.offsets)):
            if word != last:
                out.append((span[0], k))
                last = word
        return [*out, (len(text), len(encoding.ids))]


@lru_cache(maxsize=1)
def worker_counter(path: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that it knows the frequent pieces."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 1_024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens and whether these exceed ``limit``.

    Null texts count as empty (0 tokens).  Repeated rows and ids give a row each.
    ``tokenizer`` is the path of a ``tokenizers`` JSON file that all executors have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(tokenizer)
        for batch in batches:
            texts, counts = batch.column("text"), []
            for at in range(0, len(texts), 256):
                counts += counter.count(texts.slice(at, 256).to_pylist())
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"),
                       F.octet_length(text).cast("bigint").alias("n_bytes"))
    return (rows.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))
