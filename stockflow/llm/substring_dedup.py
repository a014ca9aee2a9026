"""Removal of word sequences that an earlier document already has.

Every run of ``WINDOW`` words is an edge of a de Bruijn graph.  Consecutive edges that
share their smallest node (a run of ``NODE`` words, by hash) form one unbranched path,
which is stored as a single row.  Equal edges have the same smallest node, so all paths
through a node meet in one shuffle, ordered by document.  There each edge finds the
first document that has it, and the path's source coordinates say which words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.textblocks import blocks, ngram_hashes, text_bytes

WINDOW, NODE = 13, 5
HASH_BYTES = 6  # of an edge's hash
PATH_EDGES = 32  # a path's marks are the lower half of a number, its first word is the upper one


def _document_key() -> list[Column]:
    """Id (null comes last) and a mark that tells texts with the same id apart."""
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("_doc"),
            F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(0xFFFF)).cast("int").alias("_version")]


def graph_paths(docs: DataFrame) -> DataFrame:
    """Paths: smallest node, document, place (first word and version) and the edges' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_doc").to_numpy()
            versions = batch.column("_version").to_numpy()
            for block in blocks(batch.column("text")):
                words = block.word_hashes()
                if len(words) < WINDOW:
                    continue
                edges, nodes = ngram_hashes(words, WINDOW), ngram_hashes(words, NODE)
                smallest = _sliding_min(nodes, WINDOW - NODE + 1)
                row = block.word_row()
                inside = np.flatnonzero(row[:len(edges)] == row[WINDOW - 1:])
                if not len(inside):
                    continue
                edges, smallest, row = edges[inside], smallest[inside], row[inside]
                fresh = np.ones(len(inside), bool)
                fresh[1:] = (smallest[1:] != smallest[:-1]) | (row[1:] != row[:-1])
                number = np.arange(len(inside))
                fresh |= (number - np.maximum.accumulate(np.where(fresh, number, 0))) % PATH_EDGES == 0
                first = np.flatnonzero(fresh)
                at = inside[first] - block.bounds[row[first]]
                where = block.first_row + row[first]
                # Half of a node's hash brings equal edges together; the edges' own hashes tell them apart.
                offsets = np.append(first, len(edges)).astype(np.int32) * HASH_BYTES
                hashes = np.ascontiguousarray(edges.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
                yield pa.record_batch(
                    [pa.array(ids[where]), pa.array(at * 65_536 + versions[where]),
                     pa.array(smallest[first].astype(np.uint32).view(np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)])],
                    ["doc", "place", "node", "edges"])

    return (docs.select(*_document_key(), text_bytes("text").alias("text"))
            .mapInArrow(run, "doc bigint, place bigint, node int, edges binary"))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[:-step], out[step:])
        covered += step
    return out


def edge_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All edges of a batch of paths, and where each path's edges start."""
    wide = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    hashes = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].reshape(-1, HASH_BYTES)
    edges = np.zeros((len(hashes), 8), np.uint8)
    edges[:, :HASH_BYTES] = hashes
    return edges.view(np.uint64).ravel(), (offsets - offsets[0]) // HASH_BYTES


def repeated_paths(paths: DataFrame) -> DataFrame:
    """Paths with edges that a document with a smaller id has: ``doc``, ``version``, ``marks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The edges of the last node so far, since its paths may go on in the next batch.
        held_node, held_keys, held_docs = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            node, doc = batch.column("node").to_numpy(), batch.column("doc").to_numpy()
            keys, offsets = edge_hashes(batch.column("edges"))
            path = np.repeat(np.arange(len(node)), np.diff(offsets))
            docs = doc[path]
            if held_node != node[0]:
                held_keys, held_docs = held_keys[:0], held_docs[:0]
            all_keys, all_docs = np.append(held_keys, keys), np.append(held_docs, docs)
            order = np.argsort(all_keys, kind="stable")  # documents of an edge stay in order
            fresh = np.ones(len(order), bool)
            fresh[1:] = all_keys[order[1:]] != all_keys[order[:-1]]
            owner = np.empty(len(order), np.int64)
            owner[order] = all_docs[order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]]
            later = owner[len(held_keys):] < docs
            bits = np.where(later, np.int64(1) << (np.arange(len(path)) - offsets[path]), 0)
            marks = np.add.reduceat(bits, offsets[:-1])
            same = np.append(np.full(len(held_keys), node[0]), node[path]) == node[-1]
            held_node = node[-1]
            held_keys, index = np.unique(all_keys[same], return_index=True)
            held_docs = owner[same][index]
            hit = marks != 0
            place = batch.column("place").to_numpy()[hit]
            yield pa.record_batch([pa.array(doc[hit]), pa.array((place & 0xFFFF).astype(np.int32)),
                                   pa.array((place >> 16 << 32) | marks[hit])], ["doc", "version", "marks"])

    return (paths.repartition("node").sortWithinPartitions("node", "doc")
            .mapInArrow(run, "doc bigint, version int, marks bigint"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each word of a 13-word run that also starts in a document with a smaller id.

    Returns the struct ``row`` (all columns but ``text``), ``text`` (what is left; texts
    without repeats stay as they are, else each gap becomes a space), ``n_words`` and
    ``n_removed``.  Runs are judged on the input.  Repeated rows don't remove each other,
    and a null id counts as larger than any other.  Null and short texts lose nothing;
    a null text returns empty.  Runs that share their smallest node are told apart by a
    48-bit hash, not word by word: among a million different ones, the chance of any false
    match is about 1 in 560.
    """
    marks = repeated_paths(graph_paths(docs)).groupBy("doc", "version").agg(F.collect_list("marks").alias("_marks"))
    others = [docs[c] for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), *_document_key(), text_bytes("text").alias("text"))
    joined = (rows.join(marks, (F.col("_doc") == F.col("doc")) & (F.col("_version") == F.col("version")), "left")
              .select("row", "text", "_marks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, counts = [], [], []
            for block in blocks(batch.column("text")):
                for r in range(block.rows):
                    low, high = block.bounds[r], block.bounds[r + 1]
                    counts.append(high - low)
                    marks = batch.column("_marks")[block.first_row + r]
                    if not marks.is_valid:
                        texts.append(batch.column("text")[block.first_row + r].as_py())
                        removed.append(0)
                        continue
                    gone = _covered(marks.values.to_numpy(), high - low)
                    edge = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
                    data = block.data
                    texts.append(b" ".join(data[block.starts[low + a]:block.ends[low + b - 1]].tobytes()
                                           for a, b in zip(edge[::2], edge[1::2])))
                    removed.append(int(gone.sum()))
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()),
                                   pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                  ["row", "text", "n_words", "n_removed"])

    kind = rows.schema["row"].dataType.simpleString()
    return joined.mapInArrow(run, f"row {kind}, text string, n_words bigint, n_removed bigint")


def _covered(marks: np.ndarray, words: int) -> np.ndarray:
    """Which words the marked edges cover."""
    path, bit = np.nonzero((marks[:, None] >> np.arange(PATH_EDGES)) & 1)
    starts = (marks[path] >> 32) + bit
    depth = np.zeros(words + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + WINDOW, -1)
    return np.cumsum(depth[:-1]) > 0
