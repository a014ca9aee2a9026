"""Word positions and fingerprints of many texts at once, as numpy arrays.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.  UTF-8 never uses those bytes inside another
character, so the work is done on the encoded text without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Java pattern of a word, for the SQL functions that count or extract words.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts are handled in groups of about so many bytes, which bounds the arrays.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_KEYS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def whole_row(docs: DataFrame, keep: list[str] | None = None) -> Column:
    """The columns ``keep`` (all by default) as one struct ``row``, whatever their names."""
    quoted = {c: "`" + c.replace("`", "``") + "`" for c in keep or docs.columns}
    return F.struct(*[docs[q].alias(c) for c, q in quoted.items()]).alias("row")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < length:
        size = max(length, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:length], _powers["down"][:length]


class Block:
    """A few whole texts: ``first_row`` and, per word, its byte span and hash."""

    def __init__(self, first_row: int, data: np.ndarray, offsets: np.ndarray, lower: bool):
        self.first_row, self.rows = first_row, len(offsets) - 1
        self.data = _LOWER[data] if lower else data
        space = _SPACE[data]
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        filled = offsets[:-1] < offsets[1:]
        before[offsets[:-1][filled]] = True
        after[offsets[1:][filled] - 1] = True
        self.starts = np.flatnonzero(~space & before)
        self.ends = np.flatnonzero(~space & after) + 1
        #: Row r has the words ``bounds[r]`` to ``bounds[r + 1]``.
        self.bounds = np.searchsorted(self.starts, offsets)

    def word_row(self) -> np.ndarray:
        """The row within the block of each word."""
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):  # in spans of bounded length, however long a text is
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + BLOCK_BYTES, side="right")))
            part = self.data[low:self.ends[to - 1]]
            up, down = _power_table(len(part) + 1)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_KEYS[part] * up[:-1], out=total[1:])
            start, end = self.starts[at:to] - low, self.ends[at:to] - low
            out[at:to] = mix((total[end] - total[start]) * down[start])
            at = to
        return out


def blocks(column: pa.Array, lower: bool = False) -> Iterator[Block]:
    """Cut a binary Arrow column into blocks of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        yield Block(row, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row], lower)
        row = to


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive word hashes (none if there are fewer)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        total *= _BASE
        total += words[k:len(words) - n + 1 + k]
    return mix(total + np.uint64(n))
