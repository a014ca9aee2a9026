"""Packing of tokenised documents into as few sequences as possible.

Pieces of documents are spread over groups of bounded size, which are packed apart.
Every piece first goes to the fullest sequence that has room for it.  A local search
then drains the emptiest sequences: documents move to other sequences or change places
with shorter ones there, one for one or two for one.  Each step makes the sum of the
squared fills larger, so the free room gathers in few sequences until these are empty.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.packing import cut_pieces
from stockflow.session import materialize

#: Pieces are packed in groups of about so many; a group wastes about half a sequence.
GROUP_PIECES = 8_192


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, taken in the given order: the fullest one with room, else a new one."""
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms, used, places = 0, 0, []  # bit r of `rooms` says that some sequence has room r
    for length in lengths.tolist():
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place = capacity, used
            used += 1
        places.append(place)
        if room > length:
            by_room[room - length].append(place)
            rooms |= 1 << (room - length)
    return np.array(places, np.int64)


class LocalSearch:
    """Exchanges pieces between sequences; ``places`` has the sequence of each piece."""

    def __init__(self, lengths: np.ndarray, places: np.ndarray, capacity: int):
        count = int(places.max()) + 1
        self.capacity, self.pieces = capacity, len(lengths)
        # Each sequence also holds a piece of no length, so that a move is an exchange too.
        self.lengths = np.concatenate([lengths, np.zeros(count, np.int64)])
        self.places = np.concatenate([places, np.arange(count)])
        self.room = capacity - np.bincount(places, lengths, count).astype(np.int64)
        self.used, self.least = count, -(-int(lengths.sum()) // capacity)

    def run(self) -> np.ndarray:
        """Drain sequences, emptiest first, until a whole turn empties none or no fewer can do."""
        before = None
        while self.used > self.least and self.used != before:
            before = self.used
            for donor in np.argsort(-self.room, kind="stable"):
                if self.used > self.least and self.room[donor]:
                    self._drain(int(donor))
        return self.places[:self.pieces]

    def _drain(self, donor: int) -> None:
        partners = np.flatnonzero((self.room[self.places] > 0) & (self.places != donor))
        while self.room[donor] < self.capacity:
            step = self._best_step(donor, partners)
            if step is None:
                return
            given, taken = step
            place = self.places[taken]
            gain = self.lengths[given].sum() - self.lengths[taken]
            self.places[given] = place
            if taken < self.pieces:
                self.places[taken] = donor
            self.room[place] -= gain
            self.room[donor] += gain
            partners = np.append(partners, given)
            partners = partners[(self.places[partners] != donor) & (self.room[self.places[partners]] > 0)]
        self.room[donor] = 0  # it is gone and takes nothing any more
        self.used -= 1

    def _best_step(self, donor: int, partners: np.ndarray) -> tuple[list[int], int] | None:
        """One or two pieces of the donor and the shorter piece they replace, leaving the least room there."""
        own = np.flatnonzero(self.places[:self.pieces] == donor)
        own = own[np.argsort(self.lengths[own], kind="stable")]
        values, first, number = np.unique(self.lengths[own], return_index=True, return_counts=True)
        pairs = np.triu(values[:, None] + values, 1)  # a sequence holds few different lengths
        np.fill_diagonal(pairs, np.where(number > 1, 2 * values, 0))
        longest = np.zeros(self.capacity + 1, np.int64)  # what the donor can give, up to each length
        longest[pairs] = pairs
        longest[values] = values
        longest = np.maximum.accumulate(longest)
        old = self.lengths[partners]
        limit = old + self.room[self.places[partners]]
        new = longest[limit]
        left = limit - new
        # The squared fills grow if the other sequence ends up fuller than the donor was.
        better = (new > old) & (left < self.room[donor])
        if not better.any():
            return None
        best = int(np.argmin(np.where(better, left * (self.capacity + 1) - (new - old), np.iinfo(np.int64).max)))
        given = int(new[best])
        at = int(np.searchsorted(values, given))
        if at < len(values) and values[at] == given:
            return [int(own[first[at]])], int(partners[best])
        one, two = np.argwhere(pairs == given)[0]
        return [int(own[first[one]]), int(own[first[two] + (one == two)])], int(partners[best])


def pack_group(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece (lengths from 1 to ``capacity``); numbers may have gaps."""
    return LocalSearch(lengths, best_fit(lengths, capacity), capacity).run() if len(lengths) else np.zeros(0, np.int64)


def pack_tightly(docs: DataFrame, tokenizer: str, length: int = 2_048, end_id: int = 0) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into few sequences of at most ``length`` tokens.

    Only documents above ``length`` tokens are cut, into pieces of that length and a rest.
    Null and empty texts hold only the end id.  Repeated rows and null ids are packed as
    often as they occur.  An empty table gives no rows.
    """
    pieces = materialize(cut_pieces(docs, tokenizer, length, end_id))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        place = pack_group(group["length"].to_numpy(), length)
        group["sequence_id"] = place * groups + group["group"]
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group[["doc_id", "start", "length", "ids_crc32", "sequence_id", "offset"]]

    row = F.monotonically_increasing_id()  # stored pieces keep their order
    return (pieces.select("doc_id", "start", "length", "ids_crc32", row.alias("row"))
            .withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
            .groupBy("group").applyInPandas(pack, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                                                  "sequence_id bigint, offset bigint")
            .select("doc_id", (F.col("start") / length).cast("int").alias("piece"), "start", "length", "ids_crc32",
                    "sequence_id", "offset"))
