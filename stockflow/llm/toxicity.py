"""Toxicity scores from a lexicon that is matched with misspellings and in context.

The lexicon holds word stems that labelled toxic texts use far more often than clean
ones.  It is stored as a trie; a Levenshtein automaton of a word walks that trie and
finds the stems within one edit.  A hit counts less inside a quotation.  The hits of
the densest passage and of the whole text give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.textblocks import whole_row

PASSAGE = 64  # words
QUOTE_REACH, QUOTED = 12, 0.4  # words to either side; weight of a quoted hit
_TRIM = re.compile(r"^[\W_]+|[\W_]+$")
_OPENS, _CLOSES = ('"', "“", "«", "„"), ('"', "”", "»", "“")


class Trie:
    """Lexicon stems by character; the key ``""`` marks the end of a stem."""

    def __init__(self, stems: Iterable[str]):
        self.root: dict = {}
        self.heads, self.tails = set(), set()
        for stem in stems:
            node = self.root
            for char in stem:
                node = node.setdefault(char, {})
            node[""] = stem
            if len(stem) >= 4:
                # One edit leaves the first or the second half of a stem as it is.
                self.heads.add(stem[:len(stem) // 2])
                self.tails.add(stem[len(stem) // 2:])
        self.half_lengths = sorted({len(x) for x in self.heads | self.tails})

    def stem_of(self, word: str) -> str | None:
        """The longest stem that the word starts with."""
        node, found = self.root, None
        for char in word:
            node = node.get(char)
            if node is None:
                break
            found = node.get("", found)
        return found

    def near(self, word: str) -> str | None:
        """A stem of four or more letters within one edit of the whole word."""
        if not any(word[:n] in self.heads or word[-n:] in self.tails for n in self.half_lengths):
            return None
        automaton = WithinOneEdit(word)
        walk = [(self.root, automaton.start())]
        best = None
        while walk:
            node, states = walk.pop()
            for char, below in node.items():
                if char == "":
                    if len(below) >= 4 and automaton.accepts(states):
                        best = min(best or below, below)
                elif after := automaton.step(states, char):
                    walk.append((below, after))
        return best


class WithinOneEdit:
    """Levenshtein automaton of a word; a state is (letters read, edits made)."""

    def __init__(self, word: str):
        self.word = word

    def start(self) -> frozenset[tuple[int, int]]:
        return frozenset({(0, 0), (1, 1)})

    def step(self, states: frozenset[tuple[int, int]], char: str) -> frozenset[tuple[int, int]]:
        after = set()
        for at, edits in states:
            if at < len(self.word) and self.word[at] == char:
                after |= {(at + 1, edits), (at + 2, edits + 1)}
            if not edits:
                after |= {(at + 1, 1), (at, 1)}
        return frozenset((at, edits) for at, edits in after if edits <= 1 and at <= len(self.word))

    def accepts(self, states: frozenset[tuple[int, int]]) -> bool:
        return any(at == len(self.word) for at, _ in states)


@dataclass
class ToxicityModel:
    """Weights of stems, exact and misspelled, and of the features of a text."""

    exact: dict[str, float] = field(default_factory=dict)
    misspelled: dict[str, float] = field(default_factory=dict)
    features: tuple[float, ...] = (0.0, 0.0, 0.0, -4.0)


class ToxicityScorer:
    """Scores texts with a model; remembers which words are hits."""

    def __init__(self, model: ToxicityModel, remembered: int = 500_000):
        self.model, self.limit = model, remembered
        self.trie = Trie(model.exact)
        self.seen: set[str] = set()
        self.hits: dict[str, float] = {}

    def _learn_words(self, words: Iterable[str]) -> None:
        for word in words:
            core = _TRIM.sub("", word)
            stem = self.trie.stem_of(core)
            weight = self.model.exact[stem] if stem else 0.0
            if not stem and (stem := self.trie.near(core)):
                weight = self.model.misspelled.get(stem, 0.0)
            if weight > 0:
                self.hits[word] = weight
        self.seen.update(words)

    def measure(self, text: str) -> tuple[float, float, float, float]:
        """Features: hits of the text, hits of its densest passage, length, constant (logarithms)."""
        words = text.lower().split()
        if len(self.seen) > self.limit:
            self.seen.clear()
            self.hits.clear()  # both, since a word is only looked up once
        distinct = set(words)
        if new := distinct.difference(self.seen):
            self._learn_words(new)
        total = best = 0.0
        if not self.hits.keys().isdisjoint(distinct):
            found = [(k, self.hits[w] * self._context(words, k)) for k, w in enumerate(words) if w in self.hits]
            first, passage = 0, 0.0
            for k, weight in found:
                total += weight
                passage += weight
                while found[first][0] <= k - PASSAGE:
                    passage -= found[first][1]
                    first += 1
                best = max(best, passage)
        return math.log1p(total), math.log1p(best), math.log1p(len(words)), 1.0

    @staticmethod
    def _context(words: list[str], k: int) -> float:
        before = any(w.startswith(_OPENS) for w in words[max(0, k - QUOTE_REACH):k + 1])
        after = any(w.rstrip(".,;:!?").endswith(_CLOSES) for w in words[k:k + QUOTE_REACH + 1])
        return QUOTED if before and after else 1.0

    def score(self, text: str) -> float:
        """0 to 1, higher where toxicity is likelier."""
        value = float(np.dot(self.measure(text), self.model.features))
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, value))))


def learn_model(texts: list[str], toxic: list[int], stems: int = 400, support: int = 5) -> ToxicityModel:
    """Lexicon from one half of the texts, weights of the features from the other.

    Without toxic or without clean texts the model finds everything clean.
    """
    opening, rows = set(), []
    for text, label in zip(texts, toxic):
        words = text.lower().split()
        marks = {hash(tuple(words[:8])), hash(tuple(words[-8:]))}
        if words and not marks & opening:  # copies would pass off their own words as toxic
            rows.append((text, words, int(label)))
        opening |= marks
    learn, fit = rows[::2], rows[1::2]
    if len({r[2] for r in learn}) < 2 or len({r[2] for r in fit}) < 2:
        return ToxicityModel()
    counts, contexts = (Counter(), Counter()), set()
    for _, words, label in learn:
        counts[label].update(words)
        if label:
            contexts.update(zip(["", *words], words, [*words[1:], ""]))
    totals = [sum(c.values()) for c in counts]
    in_toxic: dict[str, int] = defaultdict(int)
    for _, word, _ in contexts:
        for stem in _stems(word):
            in_toxic[stem] += 1
    in_toxic = {s: n for s, n in in_toxic.items() if n >= support}
    in_clean: dict[str, int] = defaultdict(int)
    for word, n in counts[0].items():
        for stem in _stems(word):
            if stem in in_toxic:
                in_clean[stem] += n
    ranked = []
    for stem, n in in_toxic.items():
        expected = (in_clean[stem] + 0.5) * totals[1] / totals[0]
        if n - expected > 4 * math.sqrt(expected + 1) and n > 4 * expected:
            ranked.append((n * math.log(n / expected), len(stem), stem, math.log(n / expected)))
    exact: dict[str, float] = {}
    for _, _, stem, weight in sorted(ranked, reverse=True):
        if len(exact) < stems and not any(stem.startswith(s) or s.startswith(stem) for s in exact):
            exact[stem] = weight
    # Misspellings that clean texts use as words of their own count for little or nothing.
    trie, near = Trie(exact), defaultdict(lambda: [0, 0])
    for label in (0, 1):
        for word, n in counts[label].items():
            core = _TRIM.sub("", word)
            if not trie.stem_of(core) and (stem := trie.near(core)):
                near[stem][label] += n
    misspelled = {}
    for stem, weight in exact.items():
        clean, abusive = near[stem]
        ratio = math.log((abusive + 0.5) * totals[0] / ((clean + 0.5) * totals[1]))
        misspelled[stem] = 0.7 * weight if clean + abusive < 3 else max(0.0, min(weight, ratio))
    scorer = ToxicityScorer(ToxicityModel(exact, misspelled))
    return ToxicityModel(exact, misspelled, _logistic(np.array([scorer.measure(t) for t, _, _ in fit]),
                                                      np.array([y for _, _, y in fit], float)))


def _stems(word: str) -> Iterator[str]:
    core = _TRIM.sub("", word)
    return (core[:n] for n in range(3, min(len(core), 12) + 1))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression by Newton's method with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.05 * w)
    return tuple(map(float, w))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                 sample_rows: int = 6_000) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents, picked by a hash of their id.

    ``usable`` is a condition on ``doc_id`` for the rows to learn from.  Rows without
    a label or text are left out; an id with several labels is toxic if one says so.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = (known.where(usable) if usable is not None else known).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # The sample's bound also bounds the broadcast ids and what the driver receives.
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(picked), "doc_id")
            .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).toPandas()
            .sort_values(["doc_id", "text"]))
    return learn_model(rows["text"].tolist(), rows["toxic"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3,
                   keep: list[str] | None = None) -> DataFrame:
    """Per row: the struct ``row``, ``toxicity`` (0 to 1) and ``toxic`` (at least ``threshold``).

    ``row`` holds the columns ``keep`` (all by default) of the input unchanged, whatever
    their names.  Null texts count as empty and get the score of a text without hits.
    """
    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ToxicityScorer(model)
        for texts in batches:
            yield pa.array([scorer.score(t.as_py()) for t in texts], pa.float64())

    # Python gets the texts alone.  Spark may repeat a deterministic function for each use of its result.
    score = toxicity.asNondeterministic()(F.coalesce(F.col("text"), F.lit("")))
    return docs.select(whole_row(docs, keep), score.alias("toxicity")).withColumn("toxic", F.col("toxicity") >= threshold)
