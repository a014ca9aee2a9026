"""The Merkle manifest against a plain one, built level by level."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stockflow.llm import manifest

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, more=0):
    row = {**row, "n_chars": None if row["n_chars"] is None else row["n_chars"] + more}
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def tree(leaves):
    """The root, and per leaf its siblings and sides from below."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for k, at in enumerate(places):
            other = at ^ 1
            paths[k].append(("lr"[at & 1], level[other]) if other < len(level) else ("-", ""))
            places[k] = at // 2
        level = [digest(*level[k:k + 2]) for k in range(0, len(level), 2)]
    return level[0], paths


def plain_manifest(rows, tampered):
    groups = defaultdict(list)
    for row in rows:
        groups[row["lang"]].append((row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row), row))
    langs = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {lang: tree([g[2] for g in sorted(groups[lang], key=lambda g: g[:3])]) for lang in langs}
    root, top = tree([trees[lang][0] for lang in langs])
    out = []
    for lang, upper in zip(langs, top):
        for (_, _, leaf, row), lower in zip(sorted(groups[lang], key=lambda g: g[:3]), trees[lang][1]):
            found = leaf_of(row, int(tampered(row["doc_id"])))
            for side, other in [*lower, *upper]:
                found = digest(*{"l": (found, other), "r": (other, found), "-": (found,)}[side])
            out.append((row["doc_id"], leaf, trees[lang][0], root, digest(*[s for _, s in [*lower, *upper]]), found, found == root))
    return out


@pytest.mark.parametrize(("levels", "spread"), [(12, 14), (4, 2)])
def test_equals_a_plain_tree(spark, levels, spread):
    rng = random.Random(2)
    langs = ["en"] * 300 + ["de"] * 33 + ["é"] * 2 + [None] * 7 + ["Z", "aa", "zz"]
    rows = [{"doc_id": k * 3, "source": rng.choice(["a", "", None]), "lang": lang, "n_chars": rng.choice([None, 5, 10**12]),
             "text": rng.choice([None, "", "é🙂\n", "x" * 3_000])} for k, lang in enumerate(langs)]
    rng.shuffle(rows)
    rows += [dict(rows[0]), dict(rows[0]), {**rows[1], "doc_id": None}]
    docs = spark.createDataFrame([tuple(r[c] for c in COLUMNS) + (1,) for r in rows],
                                 "doc_id bigint, source string, lang string, n_chars bigint, text string, tree int").repartition(7)
    tampered = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 0
    found = manifest.prove_documents(docs, tampered, levels=levels, spread=spread).collect()
    expected = plain_manifest(rows, lambda d: d is not None and zlib.crc32(str(d).encode()) % 7 == 0)
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert not all(r["verified"] for r in found)


def test_small_tables(spark, nothing):
    assert manifest.prove_documents(nothing, F.lit(True)).count() == 0
    row = {"doc_id": 5, "source": "s", "lang": "en", "n_chars": 1, "text": "t"}
    docs = spark.createDataFrame([tuple(row.values())], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    assert [tuple(r) for r in manifest.prove_documents(docs, F.lit(False)).collect()] == plain_manifest([row], lambda _: False)
