"""Training of the attention model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from stockflow.llm.attention import BATCH, CONTEXT, EDGE, NAMES, OVERLAP, learn_part, train
from stockflow.llm.language_model import SymbolEncoder


def test_every_window_changes_the_embeddings():
    """Each window has symbols of its own, so any window left out leaves some as they were."""
    symbols = np.append(EDGE, np.arange(BATCH * CONTEXT) + 2)
    size = len(symbols) + 1
    model = train([np.array([2, 3, EDGE]), np.array([4, 5, EDGE])], np.ones(size, bool), passes=1)
    learnt = learn_part(model, np.full(size, 1 / size), [symbols])
    assert NAMES[0] == "embed"
    embed = learnt[1:1 + model.embed.size].reshape(model.embed.shape) / learnt[0]
    moved = np.abs(embed - model.embed).max(axis=1) > 1e-4
    assert moved[symbols[:-1]].all()


def test_scores_equal_those_of_a_plain_loop():
    rng = np.random.default_rng(2)
    texts = [np.append(rng.integers(2, 40, n), EDGE) for n in (90, 0, 5, 31, 32, 40)]
    m = train(texts, rng.random(40) < 0.5)
    starts = np.cumsum([0, *map(len, texts[:-1])])
    expected = []
    for text in texts:
        before = np.append(EDGE, text[:-1])
        for k in range(len(text)):
            first = max(0, (k - OVERLAP) // (CONTEXT - OVERLAP)) * (CONTEXT - OVERLAP)
            x = m.embed[before[first:k + 1]] + m.place[:k + 1 - first]
            weight = np.exp((x[-1] @ m.query) @ (x @ m.key).T)
            gates = np.exp((x[-1] + weight / weight.sum() @ (x @ m.value)) @ m.gate + m.bias)
            expected.append(np.log(gates / gates.sum() @ m.experts[text[k]]))
    assert m.log_probabilities(np.concatenate(texts), starts) == pytest.approx(np.array(expected), abs=1e-4)


def test_each_different_word_is_encoded_once(tokenizer_dir):
    texts = ["The  cat\x0bsaw the other cat ", "", " \t", "\u00c9t\u00e9 saw unseenword", "the"]
    words = [t.encode().lower().split() for t in texts]
    encoder = SymbolEncoder(f"{tokenizer_dir}/word_bpe_49k.json")
    for _ in range(2):  # the second time, all words are known
        found = encoder.texts(pa.array([t.encode() for t in texts], pa.binary()))
        assert len(found.lengths) == len(found.hashes) == len({w for ws in words for w in ws})
        assert found.words.tolist() == [len(ws) for ws in words]
        assert found.ids[found.places()].tolist() == encoder.encode([w for ws in words for w in ws])[0].tolist()
