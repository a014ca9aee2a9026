"""A small causal self-attention language model in numpy.

Symbols are subword ids, marked if they end a word.  Attention over the preceding
symbols gives each position a mixture of experts; an expert is a distribution over all
symbols.  So a probability needs no sum over the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

WIDTH, TOPICS = 16, 8
#: Symbols a window holds, and how many of its first ones only serve as context.
CONTEXT, OVERLAP = 32, 8
#: Windows learnt from at once.
BATCH = 256
#: Windows computed at once, so few that they fit into a processor's cache.
PART = 64
#: How fast embeddings change; most occur in few batches.
EMBED_RATE = 0.05
#: Symbol 0 stands for all rare ones, 1 for the start and the end of a text.
RARE, EDGE = 0, 1


@dataclass
class AttentionModel:
    """Parameters: embeddings, positions, query/key/value maps, gates, experts."""

    embed: np.ndarray
    place: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    bias: np.ndarray
    experts: np.ndarray  # symbols x experts

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """The maps that follow each other, multiplied: query with key, and what gives the gates.

        The gates come from a symbol, the mixture of those before it, and 1.
        """
        return self.query @ self.key.T, np.concatenate([self.gate, self.value @ self.gate, self.bias[None]])

    def forward(self, before: np.ndarray, joined: tuple[np.ndarray, np.ndarray], first: int = 0) -> dict[str, np.ndarray]:
        """Gates for windows of symbols (windows x length), each from itself and those before it.

        Positions before ``first`` only serve as context.  All results but ``weight`` (windows x
        seen x seeing positions) have the positions last, since long rows are the fastest to
        compute with.  ``x`` ends with ones, so that products with it also give sums.
        """
        pair, side = joined
        size, length = before.shape
        x = np.ones((WIDTH + 1, size, length), np.float32)
        x[:WIDTH] = (self.embed.take(before, axis=0) + self.place[:length]).transpose(2, 0, 1)
        y = (pair.T @ x[:WIDTH].reshape(WIDTH, -1)).reshape(WIDTH, size, length)[:, :, first:]
        weight = _exp(x[:WIDTH].transpose(1, 2, 0) @ y.transpose(1, 0, 2))
        weight *= _past(length)[:, first:]
        inputs = np.empty((len(side), size, length - first), np.float32)
        inputs[:WIDTH] = x[:WIDTH, :, first:]
        np.matmul(x.transpose(1, 0, 2), weight, out=inputs[WIDTH:].transpose(1, 0, 2))
        total = inputs[-1].copy()
        inputs[WIDTH:] /= total
        gates = _exp(side.T @ inputs.reshape(len(side), -1))
        gates /= _sums(gates)
        return {"x": x, "y": y, "weight": weight, "total": total, "inputs": inputs, "gates": gates}

    def log_probabilities(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural log probability of every symbol of texts that begin at ``starts``.

        Each text is covered by overlapping windows; a symbol is scored once, in the
        window where it has at least ``OVERLAP`` symbols before it, if there are so many.
        """
        lengths = np.diff(np.append(starts, len(symbols)))
        step = CONTEXT - OVERLAP
        windows = np.maximum(1, -(-(lengths - OVERLAP) // step))
        text = np.repeat(np.arange(len(starts)), windows)
        number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        first = starts[text] + number * step
        before = np.empty(len(symbols) + CONTEXT + 1, np.int64)
        before[1:len(symbols) + 1], before[len(symbols) + 1:] = symbols, EDGE
        before[starts] = EDGE
        target = np.append(symbols, np.zeros(CONTEXT, symbols.dtype))
        end = starts[text] + lengths[text]
        out, joined = np.empty(len(symbols)), self.joined()
        for context in (0, OVERLAP):
            for at in _cut(np.flatnonzero((number > 0) == (context > 0)), PART):
                places = first[at, None] + np.arange(CONTEXT)
                gates = self.forward(before.take(places), joined, context)["gates"]
                places = places[:, context:]
                p = _sums(gates * self.experts.take(target.take(places).ravel(), axis=0).T)
                used = (places < end[at, None]).ravel()
                out[places.ravel()[used]] = np.log(p[used])
        return out


def _cut(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The rows in parts of at most ``size``."""
    return (rows[at:at + size] for at in range(0, len(rows), size))


def _sums(x: np.ndarray) -> np.ndarray:
    """Sums over the first axis of a matrix."""
    return np.ones(len(x), x.dtype) @ x


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials in place, within what sums of single-precision numbers can hold."""
    if x.size and (x.max() > 40 or x.min() < -40):
        np.clip(x, -40, 40, out=x)
    return np.exp(x, out=x)


@lru_cache(maxsize=8)
def _past(length: int) -> np.ndarray:
    """1 where the second position may look at the first: at itself and those before it."""
    return np.triu(np.ones((length, length), np.float32))


NAMES = ("embed", "place", "query", "key", "value", "gate", "bias")


class Learner:
    """Changes a model step by step; ``tally`` counts recent symbols by expert, ``seen`` all of them."""

    def __init__(self, model: AttentionModel, common: np.ndarray):
        self.model = replace(model, **{n: getattr(model, n).copy() for n in NAMES})
        self.common = common
        self.first = {n: np.zeros_like(getattr(model, n)) for n in NAMES}
        self.second = {n: np.zeros_like(getattr(model, n)) for n in NAMES}
        self.tally = model.experts * 2_000
        self.seen = np.zeros(model.experts.shape)
        self.step = 0

    def learn(self, symbols: np.ndarray, rng: np.random.Generator) -> None:
        """One pass over the windows of joined texts, which begin with ``EDGE``, in random order."""
        model, size = self.model, len(symbols) - 1
        for batch in _cut(rng.permutation(np.arange(0, size, CONTEXT)), BATCH):
            places = batch[:, None] + np.arange(CONTEXT + 1)
            inside = places[:, :-1] < size
            windows = symbols.take(places, mode="clip")
            # For each symbol the gradient of its embedding, and its part in the experts as the one to predict.
            changes = np.zeros((WIDTH + model.experts.shape[1], *windows.shape), np.float32)
            joined, maps = model.joined(), []
            for at in range(0, len(batch), PART):
                part = slice(at, at + PART)
                f = model.forward(windows[part, :-1], joined)
                share = f["gates"] * model.experts.take(windows[part, 1:].ravel(), axis=0).T
                share /= _sums(share)
                gate = f["gates"] - share
                if not inside[part].all():
                    share *= inside[part].ravel()
                    gate *= inside[part].ravel()
                grads, changes[:WIDTH, part, :-1] = _gradients(model, f, joined, gate)
                changes[WIDTH:, part, 1:] = share.reshape(len(share), -1, CONTEXT)
                maps.append(grads)
            rows, sums = sums_by_row(windows.ravel(), changes.reshape(len(changes), -1))
            embed, share = sums[:, :WIDTH], sums[:, WIDTH:]
            moved = embed.any(axis=1)
            self._follow({"embed": embed[moved], **{n: sum(m[n] for m in maps) for n in NAMES[1:]}}, rows[moved], int(inside.sum()))
            self.tally *= 0.99
            self.tally[rows] += share
            self.seen[rows] += share
            if self.step % 8 == 0:
                model.experts = experts_of(self.tally, self.common)

    def _follow(self, grads: dict[str, np.ndarray], symbols: np.ndarray, count: int) -> None:
        """Move the parameters against their gradients; those of the embeddings are for ``symbols`` alone."""
        self.step += 1
        for n in NAMES:
            at = symbols if n == "embed" else slice(None)
            g, value = grads[n] / count, getattr(self.model, n)
            first, second = self.first[n][at], self.second[n][at]
            first = first + 0.1 * (g - first)
            second = second + 0.01 * (g * g - second)
            self.first[n][at], self.second[n][at] = first, second
            value[at] -= (EMBED_RATE if n == "embed" else 0.01) / (1 - 0.9 ** self.step) * first / (
                np.sqrt(second / (1 - 0.99 ** self.step)) + 1e-8)


def sums_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different row numbers and, for each, the sums of its values (columns x places of ``rows``)."""
    number = np.bincount(rows)
    different = np.flatnonzero(number)
    number[different] = np.arange(len(different))
    # One count over all cells is several times faster than sums of sorted rows.
    cells = number.take(rows) + len(different) * np.arange(len(values))[:, None]
    sums = np.bincount(cells.ravel(), values.ravel(), len(different) * len(values))
    return different, np.ascontiguousarray(sums.reshape(len(values), -1).T, values.dtype)


def experts_of(tally: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Distributions over symbols from counts by expert, smoothed by the shares of all symbols."""
    experts = (tally + 20 * common[:, None]).astype(np.float32)
    return experts / experts.sum(axis=0)


def learn_part(model: AttentionModel, common: np.ndarray, parts: Iterable[np.ndarray], seed: int = 5) -> np.ndarray:
    """What one part of the texts teaches, as numbers that can be added to those of other parts.

    They are the number of symbols, the parameters times that number, and the symbols by expert.
    """
    learner, rng, size = Learner(model, common), np.random.default_rng(seed), 0
    for symbols in parts:
        learner.learn(symbols, rng)
        size += len(symbols) - 1
    return np.concatenate([[size], *(size * getattr(learner.model, n).ravel().astype(float) for n in NAMES), learner.seen.ravel()])


def merged(model: AttentionModel, common: np.ndarray, total: np.ndarray) -> AttentionModel:
    """The model with the averaged parameters of all parts, from the sum of their results."""
    if not total[0]:
        return model
    at, new = 1, {}
    for n in NAMES:
        old = getattr(model, n)
        new[n] = (total[at:at + old.size] / total[0]).astype(np.float32).reshape(old.shape)
        at += old.size
    return replace(model, **new, experts=experts_of(total[at:].reshape(model.experts.shape), common))


def train(texts: list[np.ndarray], ends_word: np.ndarray, passes: int = 2, seed: int = 3) -> AttentionModel:
    """Fit a model to texts of symbols (each ends with ``EDGE``).

    ``ends_word`` says which symbols end a word.  Experts start as the symbol counts of
    topics (groups of texts with similar symbols), within and at the start of words.
    """
    rng, size = np.random.default_rng(seed), len(ends_word)
    count = 2 * TOPICS
    symbols = np.concatenate([np.array([EDGE]), *texts])
    before, target = symbols[:-1], symbols[1:]
    topic = np.repeat(_topics(texts, size, rng), [len(t) for t in texts])
    state = topic + TOPICS * ends_word[before]
    common = np.bincount(target, minlength=size) + 0.5
    common /= common.sum()
    experts = np.empty((size, count), np.float32)
    for k in range(count):
        own = np.bincount(target[state == k], minlength=size) + 50 * common
        experts[:, k] = own / own.sum()

    def draw(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.3 / np.sqrt(shape[0] if len(shape) > 1 else 1)).astype(np.float32)

    # Embeddings start from what a symbol says about the expert that follows it.
    after = np.zeros((size, count))
    np.add.at(after, (before, state), 1)
    after = np.log((after + 0.5) / (after + 0.5).sum(axis=1, keepdims=True))
    embed = (after - after.mean(axis=1, keepdims=True)).astype(np.float32)[:, :WIDTH] * 0.5
    model = AttentionModel(embed, 0.1 * draw(CONTEXT, WIDTH), draw(WIDTH, WIDTH), draw(WIDTH, WIDTH),
                           np.eye(WIDTH, dtype=np.float32), np.eye(WIDTH, count, dtype=np.float32),
                           np.zeros(count, np.float32), experts)
    learner = Learner(model, common)
    for _ in range(passes):
        learner.learn(symbols, rng)
    return learner.model


def _gradients(m: AttentionModel, f: dict[str, np.ndarray], joined: tuple[np.ndarray, np.ndarray],
               gate: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the loss for the maps and, position by position, the embeddings, given that of the gates before their softmax."""
    pair, side = joined
    x, y, inputs, shape = f["x"], f["y"], f["inputs"], f["y"].shape
    back = (side @ gate).reshape(inputs.shape)
    own, mixture = back[:WIDTH], back[WIDTH:-1]
    mixture /= f["total"]
    back[-1] = -np.einsum("ijk,ijk->jk", mixture, inputs[WIDTH:-1])
    weight = x.transpose(1, 2, 0) @ back[WIDTH:].transpose(1, 0, 2)
    weight *= f["weight"]
    seen = np.empty(shape, np.float32)
    np.matmul(x[:WIDTH].transpose(1, 0, 2), weight, out=seen.transpose(1, 0, 2))
    seen = seen.reshape(WIDTH, -1)
    own += (pair @ seen).reshape(shape)
    looked = weight @ np.ascontiguousarray(y.transpose(1, 2, 0))
    looked += f["weight"] @ np.ascontiguousarray(mixture.transpose(1, 2, 0))
    own += looked.transpose(2, 0, 1)
    pairs = x[:WIDTH].reshape(WIDTH, -1) @ seen.T
    sides = inputs.reshape(len(inputs), -1) @ gate.T
    place = np.zeros_like(m.place)
    place[:shape[2]] = np.einsum("ijk->ki", own)
    return {"place": place, "query": pairs @ m.key, "key": pairs.T @ m.query, "value": sides[WIDTH:-1] @ m.gate.T,
            "gate": sides[:WIDTH] + m.value.T @ sides[WIDTH:-1], "bias": sides[-1]}, own


def _topics(texts: list[np.ndarray], size: int, rng: np.random.Generator) -> np.ndarray:
    """Group texts by their symbols: a mixture of unigram distributions, hard assignments."""
    common = np.bincount(np.concatenate(texts), minlength=size) + 1.0
    common /= common.sum()
    counts = [np.unique(t, return_counts=True) for t in texts]
    seeds = rng.choice(len(texts), TOPICS, replace=len(texts) < TOPICS)
    topic = np.full(len(texts), -1)
    topic[seeds] = np.arange(TOPICS)
    for _ in range(10):
        table = np.empty((size, TOPICS))
        for k in range(TOPICS):
            table[:, k] = 100 * common
            for i in np.flatnonzero(topic == k):
                table[counts[i][0], k] += counts[i][1]
        table = np.log(table / table.sum(axis=0))
        topic = np.array([np.argmax(n @ table[s]) for s, n in counts])
    return topic
