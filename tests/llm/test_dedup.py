"""Removal of repeated passages and grouping of similar texts against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stockflow.llm.components import connected_components
from stockflow.llm.jaccard_join import similar_groups
from stockflow.llm.substring_dedup import HASH_BYTES, edge_hashes, remove_repeats

WORD = re.compile("[^\x20\x09-\x0d]+")
LAST = 1 << 63


def kept_words(rows):
    first = {}
    texts = [(LAST if r["doc_id"] is None else r["doc_id"], WORD.findall(r["text"] or "")) for r in rows]
    for doc, words in texts:
        for k in range(len(words) - 12):
            key = tuple(words[k:k + 13])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, words in texts:
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < doc for j in range(k, k + 13)}
        out.append((doc, len(words), len(gone), tuple(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out)


def removed(df):
    return sorted((LAST if r["row"]["doc_id"] is None else r["row"]["doc_id"], r["n_words"], r["n_removed"],
                   tuple(WORD.findall(r["text"]))) for r in remove_repeats(df).collect())


def test_removed_words_equal_brute_force(corpus):
    expected = kept_words(corpus.collect())
    assert sum(r[2] for r in expected) > 1_000
    assert removed(corpus) == expected


def test_texts_without_repeats_stay_as_they_are(spark):
    text = "  spaced \n\n text with   thirteen words or more stays exactly as it was before the run\t"
    df = spark.createDataFrame([(1, text, "a"), (2, "short", "b")], "doc_id int, text string, doc string")
    assert {r["row"]["doc"]: r["text"] for r in remove_repeats(df).collect()} == {"a": text, "b": "short"}


def test_sample_documents_lose_the_same_words(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert removed(df) == kept_words(df.collect())


def test_runs_around_one_common_phrase_are_told_apart():
    # Paths that all share a node, with 400,000 different edges: by 32 bits, about 19 of them would match.
    edges = np.random.default_rng(3).integers(0, 1 << 63, 400_000, dtype=np.uint64)
    data = np.ascontiguousarray(edges.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
    offsets = np.arange(0, len(edges) + 1, 4, dtype=np.int32) * HASH_BYTES
    column = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    keys, starts = edge_hashes(column.slice(10))
    assert len(np.unique(keys)) == len(keys) == len(edges) - 40
    assert starts.tolist() == list(range(0, len(keys) + 1, 4))


def groups_by_brute_force(rows, size, percent):
    sets = []
    for r in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(r["text"] or "")]
        n = min(size, len(words))
        sets.append({tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set())
    docs = [LAST if r["doc_id"] is None else r["doc_id"] for r in rows]
    parent = {d: d for d in docs}

    def top(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                low, high = sorted((top(docs[i]), top(docs[j])))
                parent[high] = low
    return sorted((d, len(s), top(d)) for d, s in zip(docs, sets))


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 90)])
def test_groups_equal_brute_force(corpus, size, percent):
    found = sorted((LAST if r["doc_id"] is None else r["doc_id"], r["n_shingles"],
                    LAST if r["component_id"] is None else r["component_id"])
                   for r in similar_groups(corpus, size, percent).collect())
    assert found == groups_by_brute_force(corpus.collect(), size, percent)


def test_sample_documents_form_the_same_groups(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = sorted(tuple(r) for r in similar_groups(df).collect())
    assert found == groups_by_brute_force(df.collect(), 4, 85)


def test_empty_tables(nothing):
    assert remove_repeats(nothing).count() == 0
    assert similar_groups(nothing).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(39, 4), (9, 9), (159, 158)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    groups = defaultdict(set)
    for node, component in found.items():
        groups[component].add(node)
    assert groups == {100: set(range(100, 161)), 4: set(range(4, 40))}
