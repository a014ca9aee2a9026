"""Groups of documents whose sets of word shingles are similar.

Equal sets are merged first.  Bands of min-hashes then bring similar sets into loose
clusters.  A cluster is cut into tiles by set size, since similar sets have similar
sizes.  Within a tile, bitmaps of the hashed shingles bound the overlap of two sets
from above, and only pairs that pass are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.textblocks import Block, blocks, mix, ngram_hashes, text_bytes
from stockflow.session import materialize

#: A pair with a similarity of 0.85 shares no band with probability 7e-9.
BANDS, BAND_ROWS = 32, 5
#: Larger tiles are split; every two parts of a tile still meet.
TILE_SETS, TILE_SHINGLES = 4_096, 2_000_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a shorter text is one shingle."""
    words = block.word_hashes()
    for low, high in zip(block.bounds[:-1], block.bounds[1:]):
        own = words[low:high]
        yield np.unique(ngram_hashes(own, min(size, len(own)))) if len(own) else own


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.uint32(0xFFFFFFFF))
    for at in range(0, len(short), 2_048):
        part = _FACTORS[:, None] * short[None, at:at + 2_048] + _SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of shingles, identity of the set (two sums) and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, one, two, bands = [], [], [], []
            for block in blocks(batch.column("text"), lower=True):
                for shingles in shingle_sets(block, size):
                    counts.append(len(shingles))
                    one.append(shingles.sum(dtype=np.uint64))
                    two.append(mix(shingles).sum(dtype=np.uint64))
                    if len(shingles):
                        rows = _min_hashes(shingles).astype(np.uint64).reshape(BANDS, BAND_ROWS)
                        key = np.arange(BANDS, dtype=np.uint64)
                        for k in range(BAND_ROWS):
                            key = mix(key ^ rows[:, k])
                        bands.append(key.view(np.int64))
                    else:
                        bands.append(np.zeros(0, np.int64))
            yield pa.record_batch([batch.column("doc"), pa.array(counts, pa.int64()),
                                   pa.array(np.array(one, np.uint64).view(np.int64)),
                                   pa.array(np.array(two, np.uint64).view(np.int64)),
                                   pa.array(bands, pa.list_(pa.int64()))],
                                  ["doc", "n_shingles", "sum_one", "sum_two", "bands"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc"), text_bytes("text").alias("text"))
            .mapInArrow(run, "doc bigint, n_shingles bigint, sum_one bigint, sum_two bigint, bands array<bigint>"))


def link_tile(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile (not every pair of them)."""
    sizes = np.array([len(s) for s in sets])
    width = 1 << max(6, int(2 * sizes.max() - 1).bit_length())
    bitmap = np.zeros((len(sets), width // 8), np.uint8)
    for k, s in enumerate(sets):
        at = (s & np.uint64(width - 1)).astype(np.int64)
        np.bitwise_or.at(bitmap[k], at >> 3, (1 << (at & 7)).astype(np.uint8))
    bitmap = bitmap.view(np.uint64)
    links, left = [], np.arange(len(sets))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            k = reached.pop()
            # overlap / union >= percent / 100, with union = sum of the sizes - overlap
            needed = -(-percent * (sizes[k] + sizes[left]) // (100 + percent))
            near = np.flatnonzero(needed <= np.minimum(sizes[k], sizes[left]))
            joined = []
            for at in range(0, len(near), 1_024):
                part = near[at:at + 1_024]
                other = bitmap[left[part]]
                most = np.minimum(sizes[k] - np.bitwise_count(bitmap[k] & ~other).sum(axis=1, dtype=np.int64),
                                  sizes[left[part]] - np.bitwise_count(other & ~bitmap[k]).sum(axis=1, dtype=np.int64))
                for j in part[most >= needed[part]]:
                    mine, theirs = sets[k], sets[left[j]]
                    place = np.searchsorted(mine, theirs)
                    place[place == len(mine)] = 0
                    if np.count_nonzero(mine[place] == theirs) >= needed[j]:
                        joined.append(j)
            links += [(int(ids[k]), int(ids[left[j]])) for j in joined]
            reached += left[joined].tolist()
            left = np.delete(left, joined)
    return links


def similar_groups(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents are linked if their sets of lower-cased ``size``-word shingles overlap in
    at least ``percent`` per cent of their union; a component is named after its smallest id.
    Texts with fewer words are one shingle.  Null and empty texts have none and are alone.
    Rows that repeat an id with another text are the same document.  Null ids are grouped
    as the largest id and return as null.
    """
    last = (1 << 63) - 1
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(last)).alias("doc_id"), "text")
    every = materialize(profiles(docs, size))
    identity = ["n_shingles", "sum_one", "sum_two"]
    sets = materialize(every.where("n_shingles > 0").groupBy(*identity)
                       .agg(F.min("doc").alias("first"), F.first("bands").alias("bands")))
    keys = sets.select("first", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("first").alias("hub"), F.max("first").alias("top")).where("hub < top")
    clusters = connected_components(keys.join(shared, "key").select(F.col("first").alias("a"), F.col("hub").alias("b")))

    # Similar sets differ in size by less than one band, so they are in the same or in neighbouring ones.
    step = math.log(100 / (percent - 0.01))
    members = (sets.join(clusters, F.col("first") == F.col("node"))
               .select("first", "n_shingles", F.col("component").alias("cluster"),
                       F.explode(F.array(*[F.floor(F.log("n_shingles") / step).cast("int") + k for k in (0, 1)])).alias("band")))
    tiles = (members.groupBy("cluster", "band")
             .agg(F.greatest(F.ceil(F.count("*") / TILE_SETS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).alias("parts"),
                  F.count("*").alias("n")).where("n > 1").drop("n"))
    # A part meets every part of its tile, itself included, in one place each.
    part = F.pmod(F.xxhash64("first"), F.col("parts"))
    placed = (members.join(tiles, ["cluster", "band"])
              .select("first", "cluster", "band", part.alias("part"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
              .groupBy("first").agg(F.collect_set(F.xxhash64(
                  "cluster", "band", F.least("part", "other"), F.greatest("part", "other"))).alias("tiles")))
    texts = docs.join(placed, F.col("doc_id") == F.col("first")).select("doc_id", text_bytes("text").alias("text"), "tiles")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=True):
                found = [s.tobytes() for s in shingle_sets(block, size)]
                own = batch.slice(block.first_row, block.rows)
                yield pa.record_batch([own.column("doc_id"), own.column("tiles"), pa.array(found, pa.binary())],
                                      ["doc_id", "tiles", "shingles"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, own = None, [], []

        def finish() -> pa.RecordBatch:
            links = link_tile(np.array(ids), own, percent) if len(ids) > 1 else []
            a, b = zip(*links) if links else ((), ())
            return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for at, doc, shingles in zip(*(batch.column(c).to_pylist() for c in ("tile", "doc_id", "shingles"))):
                if at != tile:
                    if len(ids) > 1:
                        yield finish()
                    tile, ids, own = at, [], []
                if shingles:
                    ids.append(doc)
                    own.append(np.frombuffer(shingles, np.uint64))
        yield finish()

    links = (texts.mapInArrow(hashed, "doc_id bigint, tiles array<bigint>, shingles binary")
             .select(F.explode("tiles").alias("tile"), "doc_id", "shingles")
             .repartition("tile").sortWithinPartitions("tile", "doc_id")
             .mapInArrow(linked, "a bigint, b bigint"))
    # Ids with several texts connect the groups of these.
    named = every.join(sets.select(*identity, "first"), identity, "left")
    several = (named.where("first is not null").groupBy("doc").agg(F.min("first").alias("low"), F.max("first").alias("high"))
               .where("low < high"))
    joints = several.select(F.col("doc").alias("a"), F.col("low").alias("b")).union(several.select("doc", "high"))
    groups = connected_components(links.union(joints))
    return (named.join(groups, F.coalesce("first", "doc") == F.col("node"), "left")
            .select(F.nullif("doc", F.lit(last)).alias("doc_id"), "n_shingles",
                    F.nullif(F.coalesce("component", "first", "doc"), F.lit(last)).alias("component_id")))
