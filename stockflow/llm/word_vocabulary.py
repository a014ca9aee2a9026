"""Token ids of words for a byte-pair vocabulary with word ends.

``tokenizers`` reads such a file, but is slow for the many rare words of a large corpus.
``tiktoken`` gives the same ids faster if a zero byte marks the word ends.  It gets the
words that need no Unicode normalisation; the few others go the slower way.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

#: What the vocabulary splits words into, for lower-case text with Latin letters.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\na-zß-öø-ÿ0-9]+")
#: Characters that lower-casing alone normalises; "|" is left out since special tokens have it.
_PLAIN = np.zeros(257, bool)
_PLAIN[[c for c in [*range(33, 127), *range(0xC0, 0x100)] if chr(c) not in "|×÷"]] = True
_PLAIN[10] = True
LONGEST = 200  # characters


def _byte_of() -> dict[str, int]:
    """The byte behind each character of the vocabulary: itself if printable, else numbered from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class WordVocabulary:
    """A ``tokenizers`` JSON file: byte pairs, ``</w>`` at word ends, lower case, ids in the order of merges."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        byte = _byte_of()
        ranks = {bytes(byte[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>"): number
                 for token, number in vocabulary.items() if token not in special}
        self.between = ranks[b"\n"]
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\n\x00]+\x00|\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each word has."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = b"\n".join(words).decode("utf-8", "replace")
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        breaks = np.flatnonzero(codes == 10)
        slow = np.union1d(np.searchsorted(breaks, np.flatnonzero(~_PLAIN[np.minimum(codes, 256)])),
                          np.flatnonzero(np.diff(breaks, prepend=-1, append=len(codes)) > LONGEST + 1))
        if len(slow):
            lines = text.split("\n")
            found = [e.ids for e in self.tokenizer.encode_batch_fast([lines[k] for k in slow], add_special_tokens=False)]
            for k in slow:
                lines[k] = ""
            text = "\n".join(lines)
        ids = self.fast.encode_to_numpy(_PARTS.sub("\\g<0>\0", text.lower()), disallowed_special=()).astype(np.int64)
        breaks = np.flatnonzero(ids == self.between)
        lengths = np.diff(breaks, prepend=-1, append=len(ids)) - 1
        ids = np.delete(ids, breaks)
        if len(slow):
            own = np.array([len(f) for f in found])
            ids = np.insert(ids, np.repeat((np.cumsum(lengths) - lengths)[slow], own), [i for f in found for i in f])
            lengths[slow] = own
        return ids, lengths
