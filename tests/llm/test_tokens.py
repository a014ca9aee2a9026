"""Token counts, packing and the language model."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.attention import CONTEXT, EDGE, OVERLAP, train
from stockflow.llm.language_model import score_texts
from stockflow.llm.packing import pack_documents, place_lengths
from stockflow.llm.token_counts import TokenCounter, count_tokens
from stockflow.llm.word_vocabulary import WordVocabulary
from tests.llm.texts import make_texts


@pytest.fixture(scope="module")
def byte_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


# Made up for the test: texts whose pieces are hard to align.
HARD = ["ab" * 9_000 + " x" * 3_000, " " * 8_000 + "q", "<|endoftext|>" * 900, "a  b \n c\n\n d  ", "x <|endoftext|> y",
        "".join(np.random.default_rng(1).choice(list("ab \n'<|>sendoftxé1 "), 20_000)), "é  ́ z", "\x1c b\x85 c"]


@pytest.mark.parametrize(("chunk", "overlap"), [(65_536, 1_024), (3_000, 40), (500, 8)])
def test_chunked_counts_equal_the_library(byte_file, chunk, overlap):
    texts = [t or "" for t in make_texts()] + HARD
    whole = Tokenizer.from_file(byte_file).encode_batch(texts, add_special_tokens=False)
    assert TokenCounter(byte_file, chunk, overlap).count(texts) == [len(e) for e in whole]


def test_count_tokens(corpus, nothing, byte_file):
    library = Tokenizer.from_file(byte_file)
    expected = Counter()
    for r in corpus.collect():
        n = len(library.encode(r["text"] or "", add_special_tokens=False))
        expected[(r["doc_id"], len((r["text"] or "").encode()), n, n > 100)] += 1
    assert Counter(tuple(r) for r in count_tokens(corpus, byte_file, limit=100).collect()) == expected
    assert count_tokens(nothing, byte_file).count() == 0


def test_every_token_is_packed_once(corpus, nothing, word_file):
    library, length = Tokenizer.from_file(word_file), 256
    rows = [r.asDict() for r in pack_documents(corpus, word_file, length).collect()]
    expected = Counter()
    for r in corpus.collect():
        ids = np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), length):
            piece = ids[at:at + length]
            expected[(r["doc_id"], at, len(piece), zlib.crc32(piece.tobytes()), len(ids))] += 1
    assert Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in rows) == expected
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= length and sorted(sequences) == list(range(len(sequences)))
    assert sum(sequences.values()) > 0.97 * length * (len(sequences) - 1)
    assert pack_documents(nothing, word_file).count() == 0


def test_placed_lengths_fill_sequences():
    rng = np.random.default_rng(0)
    counts = Counter(np.minimum(2_048, rng.lognormal(6, 1.2, 20_000).astype(int) + 1).tolist())
    placed = place_lengths(dict(counts), 2_048)
    used = sum(k * n for k, n in counts.items())
    assert used > 0.99 * 2_048 * max(first + past - rank for _, rank, past, first, _ in placed)
    assert place_lengths({10: 1_000_000}, 2_048)[-1][3] < 5_000


def test_language_model_counts_and_held_out_scores(spark, mid_dir, word_file):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(10**9, None), (10**9 + 1, ""), (None, "The the")], docs.schema))
    trains = F.pmod("doc_id", F.lit(5)) != 2
    rows = score_texts(docs, word_file, trains).toPandas().set_index("doc_id")
    texts = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [None] for r in docs.collect()}
    counts = Counter(w for d, t in texts.items() if d is not None and d % 5 != 2 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for doc, tokens in list(texts.items())[-200:]:
        row = rows.loc[doc] if doc is not None else rows[rows.index.isna()].iloc[0]
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row["base_score"] == pytest.approx(base)
    assert np.isfinite(rows["score"]).all() and (rows["score"] < 0).all()


def test_language_model_without_training_texts(corpus, nothing, word_file):
    rows = score_texts(corpus, word_file, F.lit(False)).collect()
    assert len(rows) == corpus.count() and all(r["n_known"] == 0 and r["score"] < 0 for r in rows)
    assert score_texts(nothing, word_file, F.lit(True)).count() == 0


def test_word_ids_equal_those_of_the_tokenizer_itself(word_file):
    # Made-up words: plain ones, and such as need normalisation or look like special tokens.
    letters = random.Random(4)
    words = ["it's", "''s", "<|endoftext|>", "a<|endoftext|>b", "a\0b", "\u0085", "été", "Σς", "x" * 500]
    for alphabet in ("abcdeilmnrstvDE'Éß.,-07", "abc'×ª\u0301İ中дﬁ|<>\u200b"):
        words += ["".join(letters.choices(alphabet, k=letters.randint(1, 30))) for _ in range(2_000)]
    vocabulary = WordVocabulary(word_file)
    ids, lengths = vocabulary.encode([w.encode() for w in words])
    expected = [e.ids for e in vocabulary.tokenizer.encode_batch(words, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == expected


def test_every_symbol_is_scored_with_eight_before_it():
    rng = np.random.default_rng(4)
    symbols = rng.integers(2, 50, 120)
    model = train([np.append(symbols, EDGE)], rng.random(50) < 0.5)
    scores = model.log_probabilities(symbols, np.array([0]))
    for k in range(8, len(symbols)):
        changed = symbols.copy()
        changed[k - 8] = 2 + (changed[k - 8] - 1) % 48
        assert model.log_probabilities(changed, np.array([0]))[k] != scores[k], k


def test_model_learns_from_texts_outside_the_sample(spark, small_dir, word_file):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    few, many = (score_texts(docs, word_file, F.pmod("doc_id", F.lit(5)) != 2, sample_rows=n).where("not trained")
                 .agg(F.sum("score") / F.sum("n_tokens")).first()[0] for n in (4, 3_000))
    assert few > many - 0.5  # learning from the sample alone loses more than 1.5


def test_attention_scores_equal_a_plain_loop():
    rng = np.random.default_rng(6)
    texts = [np.append(rng.integers(2, 30, n), EDGE) for n in (70, 1, 32, 33)]
    m = train(texts, rng.random(30) < 0.5)
    starts = np.cumsum([0, *map(len, texts[:-1])])
    found = np.split(m.log_probabilities(np.concatenate(texts), starts), starts[1:])
    for text, scores in zip(texts, found):
        before = [EDGE, *text[:-1]]
        for k, symbol in enumerate(text):
            first = 0 if k < CONTEXT else (k - OVERLAP) // (CONTEXT - OVERLAP) * (CONTEXT - OVERLAP)
            x = np.array([m.embed[s] + m.place[j] for j, s in enumerate(before[first:k + 1])], float)
            weight = np.exp([x[-1] @ m.query @ (m.key.T @ y) for y in x])
            h = x[-1] + sum(w * (y @ m.value) for w, y in zip(weight / weight.sum(), x))
            gates = np.exp(h @ m.gate + m.bias)
            assert scores[k] == pytest.approx(np.log(gates @ m.experts[symbol] / gates.sum()), abs=1e-4)
