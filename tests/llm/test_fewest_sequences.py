"""Tight packing: the search by itself, and every token of a small corpus."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockflow.llm.fewest_sequences import LocalSearch, best_fit, pack_group, pack_tightly


def fills(lengths, places):
    return sorted(np.bincount(places, lengths)[np.unique(places)].astype(int).tolist())


def test_best_fit_takes_the_fullest_sequence_with_room():
    assert best_fit(np.array([6, 7, 3, 2, 2]), 10).tolist() == [0, 1, 1, 0, 0]


@pytest.mark.parametrize(("lengths", "places"), [
    ([6, 3, 4, 4], [0, 0, 1, 2]),  # a move
    ([6, 3, 4, 5, 2], [0, 0, 1, 1, 2]),  # 2 moves only after an exchange
    ([5, 5, 3, 4, 4, 3, 3, 3], [0, 3, 0, 1, 1, 2, 2, 2]),
])
def test_search_empties_sequences(lengths, places):
    lengths, places = np.array(lengths), np.array(places)
    found = LocalSearch(lengths, places, 10).run()
    assert len(set(found.tolist())) == -(-lengths.sum() // 10) and max(fills(lengths, found)) <= 10


def test_every_step_raises_the_squared_fills():
    lengths = np.random.default_rng(1).integers(150, 900, 600)
    search = LocalSearch(lengths, best_fit(lengths, 2_048), 2_048)
    sizes, step = [], search._best_step

    def watched(*args):
        sizes.append(sum(f * f for f in fills(lengths, search.places[:600])))
        return step(*args)

    search._best_step = watched
    first = search.used
    assert max(fills(lengths, search.run())) <= 2_048
    assert sizes == sorted(sizes) and search.used < first


@pytest.mark.parametrize("seed", range(4))
def test_few_sequences_are_used(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(2_048, rng.lognormal(6, 1, 3_000).astype(int) + 1)
    places = pack_group(lengths, 2_048)
    assert max(fills(lengths, places)) <= 2_048
    assert len(np.unique(places)) <= 1.004 * -(-lengths.sum() // 2_048)
    assert len(np.unique(pack_group(np.full(50, 1_100), 2_048))) == 50


def test_every_token_is_in_one_piece(corpus, nothing, tokenizer_dir):
    file, length = f"{tokenizer_dir}/word_bpe_49k.json", 128
    library, expected, total = Tokenizer.from_file(file), Counter(), 0
    for r in corpus.collect():
        ids = np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        for k in range(0, len(ids), length):
            expected[r["doc_id"], k // length, k, len(ids[k:k + length]), zlib.crc32(ids[k:k + length].tobytes())] += 1
    sequences, found = defaultdict(list), Counter()
    for r in pack_tightly(corpus, file, length).collect():
        found[r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]] += 1
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert found == expected
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= length
    assert len(sequences) <= 1.03 * total / length + 1
    assert pack_tightly(nothing, file).count() == 0
