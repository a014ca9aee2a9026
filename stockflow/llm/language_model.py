"""Scores of texts by a language model, beside those of plain word counts.

Word counts and the counts of neighbouring subwords in words cover all training texts.
The attention model starts from a sample and then learns from all training texts: each
task trains on its own part, and the results are averaged.  It predicts subwords, together
with the neighbour counts.  A word's probability mixes what they say with the
word's frequency, if it is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.attention import EDGE, RARE, AttentionModel, learn_part, merged, train
from stockflow.llm.textblocks import Block, blocks, text_bytes
from stockflow.llm.word_vocabulary import WordVocabulary
from stockflow.session import materialize

#: Words that make up at least this part of all tokens are frequent, so there are at most its inverse.
#: The same holds for pairs of neighbouring subwords.
FREQUENT = 1e-6
#: Weight of the neighbour counts, and what is taken off each count for unseen neighbours.
PAIR_WEIGHT, DISCOUNT = 0.95, 0.7
_HELD_BYTES = 64 << 20


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, spelling, n): occurrences of each lower-cased word, with its hash."""

    def count(block: Block) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        words, at, n = np.unique(block.word_hashes(), return_index=True, return_counts=True)
        # Words and the gaps between them take turns.
        edges = np.column_stack([block.starts, block.ends]).ravel().astype(np.int32)
        runs = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(block.data)])
        return words, runs.take(pa.array(2 * at)), n

    def add_up(parts: list[tuple[np.ndarray, pa.Array, np.ndarray]]) -> pa.RecordBatch:
        words, spellings, n = zip(*parts)
        words, at, place = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        return pa.record_batch([pa.array(words.view(np.int64)), pa.concat_arrays(spellings).take(pa.array(at)),
                                pa.array(np.bincount(place, np.concatenate(n)).astype(np.int64))], ["word", "spelling", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for block in blocks(batch.column("text"), lower=True):
                if len(block.starts):
                    parts.append(count(block))
                    held += len(block.data)
                if held > _HELD_BYTES:
                    yield add_up(parts)
                    parts, held = [], 0
        if parts:
            yield add_up(parts)

    return (docs.select(text_bytes("text").alias("text")).mapInArrow(run, "word bigint, spelling binary, n bigint")
            .groupBy("word", "spelling").agg(F.sum("n").alias("n")))


def neighbour_counts(words: DataFrame, tokenizer: str) -> DataFrame:
    """(before, after, n): how often a subword follows another one inside the counted words.

    With -1 as ``before``, n is how often the subword occurs at all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            if not len(batch):
                continue
            ids, lengths = encoder.encode(batch.column("spelling").to_pylist())
            word = np.repeat(np.arange(len(lengths)), lengths)
            inside = word[1:] == word[:-1]
            pairs, place = np.unique((ids[:-1] * 2 * encoder.size + ids[1:])[inside], return_inverse=True)
            each = batch.column("n").to_numpy()[word]
            n = np.bincount(place, each[1:][inside], len(pairs)).astype(np.int64)
            single = np.bincount(ids, each).astype(np.int64)
            seen = np.flatnonzero(single)
            yield pa.record_batch([pa.array(np.append(pairs // (2 * encoder.size), np.full(len(seen), -1))),
                                   pa.array(np.append(pairs % (2 * encoder.size), seen)), pa.array(np.append(n, single[seen]))],
                                  ["before", "after", "n"])

    return (words.select("spelling", "n").mapInArrow(run, "before bigint, after bigint, n bigint")
            .groupBy("before", "after").agg(F.sum("n").alias("n")))


@dataclass
class EncodedTexts:
    """Several texts as their different words, and where these occur.

    The different words have marked subword ids, one after another, their number and a hash.
    """

    ids: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    word: np.ndarray  # for each word of the texts, which of the different ones it is
    words: np.ndarray  # number per text

    def places(self) -> np.ndarray:
        """For each subword of the texts, its place in ``ids``."""
        lengths = self.lengths[self.word]
        shift = (np.cumsum(self.lengths) - self.lengths)[self.word] - (np.cumsum(lengths) - lengths)
        return np.arange(lengths.sum()) + np.repeat(shift, lengths)


class SymbolEncoder:
    """Subword ids of words; an id that ends a word is marked by adding the vocabulary's size."""

    def __init__(self, path: str, remembered: int = 250_000):
        self.vocabulary, self.limit = WordVocabulary(path), remembered
        self.size = self.vocabulary.size
        self._forget()

    def _forget(self) -> None:
        """Start with no known words: their sorted hashes and numbers, their ids one after another, and how many each has."""
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The marked ids of all words, and how many each word has (at least one)."""
        ids, lengths = self.vocabulary.encode(words)
        if (empty := lengths == 0).any():  # such as a word of control characters
            ids, lengths = np.insert(ids, np.cumsum(lengths)[empty], 0), lengths + empty
        ids[np.cumsum(lengths) - 1] += self.size
        return ids, lengths

    def texts(self, texts: pa.Array) -> EncodedTexts:
        """Encode the lower-cased words of each text (UTF-8 bytes)."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.view(pa.string())))
        split = pc.ascii_split_whitespace(trimmed)
        # A text without words is split into one empty word.
        words = np.where(pc.binary_length(trimmed).to_numpy() > 0, pc.list_value_length(split).to_numpy(), 0).astype(np.int64)
        every = split.flatten()
        every = every.filter(pc.greater(pc.binary_length(every), 0)).dictionary_encode()
        different = every.dictionary.view(pa.binary())
        hashes = np.concatenate([np.zeros(0, np.uint64), *(block.word_hashes() for block in blocks(different))])
        if len(self.number) > self.limit:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, ~hashes[-1:])[at] != hashes)
        if len(new):
            ids, lengths = self.encode(different.take(pa.array(new)).to_numpy(zero_copy_only=False).tolist())
            order = new[np.argsort(hashes[new])]
            number = np.empty(len(hashes), np.int64)
            number[new] = np.arange(len(self.number), len(self.number) + len(new))
            self.hashes, self.number = (np.insert(old, at[order], more[order]) for old, more in
                                        ((self.hashes, hashes), (self.number, number)))
            self.ids, self.lengths = np.append(self.ids, ids), np.append(self.lengths, lengths)
            at = np.searchsorted(self.hashes, hashes)
        known = self.number[at]
        places = EncodedTexts(self.ids, self.lengths, self.hashes, known, words).places()
        return EncodedTexts(self.ids[places], self.lengths[known], hashes, every.indices.to_numpy(), words)


class PairCounts:
    """How often a symbol follows another one inside a word, interpolated with given probabilities.

    ``pairs`` holds the frequent pairs (before, after, n), ``totals`` how often each
    subword is followed by any (before, n); both by marked subword id.
    """

    def __init__(self, pairs: pd.DataFrame, totals: pd.DataFrame, symbol: np.ndarray, size: int):
        self.size = size
        before, after = symbol[pairs["before"]], symbol[pairs["after"]]
        known = (before != RARE) & (after != RARE)
        keys = before[known] * size + after[known]
        order = np.argsort(keys)
        followed = np.ones(size)
        followed[symbol[totals["before"]]] = totals["n"]
        self.pairs = keys[order]
        self.shares = np.maximum(pairs["n"].to_numpy()[known][order] - DISCOUNT, 0) / followed[self.pairs // size]
        self.rest = 1 - np.bincount(self.pairs // size, self.shares, size)

    def inside(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol of words, its share after the one before it, and what is left there for other models.

        The first symbol of a word follows none.
        """
        before = np.append(EDGE, symbols[:-1])[:len(symbols)]
        before[np.cumsum(lengths) - lengths] = EDGE
        if not len(self.pairs):
            return np.zeros(len(symbols)), np.ones(len(symbols))
        pair = before * self.size + symbols
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.shares[at], 0), self.rest[before]


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> SymbolEncoder:
    """One encoder for all tasks of a Python worker, since reading the vocabulary takes time."""
    return SymbolEncoder(path)


@dataclass
class TextModel:
    """The attention model, its symbols, and the frequent words with their share of all tokens."""

    attention: AttentionModel | None
    symbol: np.ndarray  # by marked subword id
    frequent: np.ndarray  # sorted hashes
    counts: np.ndarray
    pairs: PairCounts | None = None
    mixed: float = 0.3  # weight of the word frequencies

    def counts_of(self, hashes: np.ndarray) -> np.ndarray:
        """Count of each word among the frequent ones; 0 if not there."""
        if not len(self.frequent):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.counts[at], 0)

    def symbols(self, texts: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all texts, each closed by ``EDGE``, and where each text starts."""
        ends = np.append(0, np.cumsum(texts.lengths[texts.word]))[np.cumsum(texts.words)]
        return (np.insert(self.symbol[texts.ids][texts.places()], ends, EDGE),
                np.append(0, ends[:-1] + np.arange(1, len(ends))))

    def word_scores(self, texts: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Attention's log probability and ``counts_of`` every word and, last, end (0) of each text."""
        symbols, starts = self.symbols(texts)
        ends = np.cumsum(texts.words)
        lengths = np.insert(texts.lengths[texts.word], ends, 1)
        if self.attention:
            logs = self.attention.log_probabilities(symbols, starts)
            # Neighbours lie inside words, so each different word needs them once.
            share, rest = self.pairs.inside(self.symbol[texts.ids], texts.lengths)
            within, places = symbols != EDGE, texts.places()
            p = np.exp(logs[within])
            logs[within] = np.log(PAIR_WEIGHT * share[places] + (PAIR_WEIGHT * rest + 1 - PAIR_WEIGHT)[places] * p)
        else:
            logs = np.full(len(symbols), -np.log(len(self.symbol) + 1.0))
        logs[symbols == RARE] -= np.log(len(self.symbol))
        return np.add.reduceat(logs, np.cumsum(lengths) - lengths), np.insert(self.counts_of(texts.hashes)[texts.word], ends, 0)

    def mix(self, logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 probabilities from both results of ``word_scores``."""
        share = np.log(self.mixed * counts / max(1, self.counts.sum()), out=np.full(len(counts), -np.inf), where=counts > 0)
        return np.logaddexp(np.log(1 - self.mixed) + logs, share) / np.log(10)


def train_text_model(texts: list[bytes], rest: list[bytes], learnt: DataFrame, tokenizer: str, frequent: np.ndarray,
                     counts: np.ndarray, subwords: pd.DataFrame, pairs: pd.DataFrame, totals: pd.DataFrame,
                     texts_seen: int) -> TextModel:
    """Start from the sample ``texts`` and learn from all of ``learnt``; without any text, all symbols are equally likely.

    ``subwords`` has the count of each marked subword id in all training texts (after, n).
    ``rest`` are texts that tell how far to trust the word frequencies.
    """
    encoder = SymbolEncoder(tokenizer)
    model = TextModel(None, np.zeros(2 * encoder.size, np.int64), frequent, counts)
    if not texts:
        return model
    number = np.zeros(len(model.symbol), np.int64)
    number[subwords["after"]] = subwords["n"]
    kept = np.flatnonzero(number > 1)
    model.symbol[kept] = np.arange(2, len(kept) + 2)
    ends_word = np.concatenate([[True, True], kept >= encoder.size])
    symbols, starts = model.symbols(encoder.texts(pa.array(texts, pa.binary())))
    start = train(np.split(symbols, starts[1:]), ends_word, passes=1)
    common = np.concatenate([[number[number == 1].sum(), texts_seen], number[kept]]) + 0.5
    common /= common.sum()
    symbol = TextModel(None, model.symbol, frequent[:0], counts[:0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[np.ndarray]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    some = worker_encoder(tokenizer).texts(batch.column("text").slice(at, 256))
                    yield np.append(EDGE, symbol.symbols(some)[0])

        yield pa.record_batch([pa.array([learn_part(start, common, parts()).tobytes()], pa.binary())], ["learnt"])

    # Added up in three rounds, so that the driver receives few results however many tasks there are.
    total = (learnt.select(text_bytes("text").alias("text")).mapInArrow(run, "learnt binary").rdd
             .map(lambda row: np.frombuffer(row[0])).treeReduce(np.add, 3))
    model.attention = merged(start, common, total)
    model.pairs = PairCounts(pairs, totals, model.symbol, len(ends_word))
    if rest:
        logs, seen = model.word_scores(encoder.texts(pa.array(rest, pa.binary())))
        shares = seen / max(1, counts.sum())
        for _ in range(20):
            mine = model.mixed * shares
            model.mixed = float(np.clip((mine / (mine + (1 - model.mixed) * np.exp(logs) + 1e-300)).mean(), 0.01, 0.99))
    return model


def score_texts(docs: DataFrame, tokenizer: str, trains: Column, sample_rows: int = 3_000) -> DataFrame:
    """Log10 probabilities of every document by the model and by word counts alone.

    ``trains`` is a condition on ``doc_id`` for the texts to learn from; counts cover all
    of them.  The attention model starts from at most ``sample_rows``, picked by a hash, and
    learns from all but a few of these, which tell its weight.  Tokens are the words and one end per text, so null and empty texts have one.  Returns ``doc_id``,
    ``trained``, ``n_tokens``, ``n_known`` (tokens that training texts have),
    ``train_tokens``, ``base_score`` (counts plus one) and ``score``.  Repeated rows count
    and return as often as they occur; a null id doesn't train.
    """
    docs = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trained"))
    learnt = docs.where("trained")
    counts = materialize(word_counts(learnt))
    row = counts.agg(F.sum("n"), F.count("*")).first()
    texts_seen = learnt.select("doc_id").count()
    total, distinct = (row[0] or 0) + texts_seen, row[1] + bool(texts_seen)
    every = materialize(neighbour_counts(counts, tokenizer))
    subwords, neighbours = every.where("before < 0").select("after", "n").toPandas(), every.where("before >= 0")
    least = (neighbours.agg(F.sum("n")).first()[0] or 0) * FREQUENT
    pairs = neighbours.where(F.col("n") >= least).toPandas()
    followed = neighbours.groupBy("before").agg(F.sum("n").alias("n")).toPandas()  # a row per subword at most
    often = counts.select("word", "n").where(F.col("n") >= total * FREQUENT).toPandas().sort_values("word")
    hashes = often["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    sample = (learnt.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (learnt.join(F.broadcast(sample), "doc_id").select("doc_id", text_bytes("text").alias("text")).toPandas()
            .sort_values(["doc_id", "text"]).sample(frac=1, random_state=1))
    rows = rows[rows["text"].map(lambda t: bool(bytes(t).strip())).astype(bool)]
    kept_back = rows["doc_id"].iloc[max(1, len(rows) * 19 // 20):].unique().tolist()
    kept_back = [d for d in kept_back if d != rows["doc_id"].iloc[0]]
    apart = rows["doc_id"].isin(kept_back)
    fit_on, rest = ([bytes(t) for t in part] for part in (rows["text"][~apart], rows["text"][apart]))
    model = train_text_model(fit_on, rest, learnt.where(~F.col("doc_id").isin(kept_back)), tokenizer, hashes[order],
                             often["n"].to_numpy(np.int64)[order], subwords, pairs, followed, texts_seen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = encoder.texts(part.column("text"))
                logs, counts = model.word_scores(texts)
                ends = np.cumsum(texts.words + 1)
                starts = ends - texts.words - 1
                rare = np.delete(counts, ends - 1) == 0
                rare_before = np.append(0, np.cumsum(rare))[np.append(0, np.cumsum(texts.words))]
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("trained"), pa.array(texts.words + 1),
                     pa.array(texts.words - np.diff(rare_before)),
                     pa.array(np.add.reduceat(np.log10(counts + 1.0) * (counts > 0), starts)),
                     pa.array(np.add.reduceat(model.mix(logs, counts), starts)),
                     pa.ListArray.from_arrays(pa.array(rare_before.astype(np.int32)),
                                              pa.array(texts.hashes[texts.word[rare]].view(np.int64)))],
                    ["doc_id", "trained", "n_tokens", "often", "often_log", "score", "others"])

    scored = materialize(docs.select("doc_id", "trained", text_bytes("text").alias("text")).mapInArrow(
        run, "doc_id bigint, trained boolean, n_tokens bigint, often bigint, often_log double, score double, "
             "others array<bigint>")).withColumn("_row", F.monotonically_increasing_id())
    # The other words are too many to send to every task, so they meet their counts in a join.
    others = (scored.select("_row", F.explode("others").alias("word")).join(counts.select("word", "n"), "word")
              .groupBy("_row").agg(F.count("*").alias("n"), F.sum(F.log10(F.col("n") + 1.0)).alias("log")))
    end_log = float(np.log10(texts_seen + 1))
    return (scored.join(others, "_row", "left")
            .select("doc_id", "trained", "n_tokens",
                    (F.col("often") + F.coalesce("n", F.lit(0)) + int(texts_seen > 0)).alias("n_known"),
                    F.lit(total).cast("bigint").alias("train_tokens"),
                    (F.col("often_log") + F.coalesce("log", F.lit(0.0)) + end_log
                     - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score"))
