"""Invented texts for the tests of the corpus operators."""

from __future__ import annotations

import random


def make_texts(seed: int = 1, base: int = 60) -> list[str | None]:
    """Invented texts with copies, edited copies, shared passages and odd cases."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(["ka", "lo", "mi", "né", "tu", "So"], k=rng.randint(1, 4))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 220))) for _ in range(base)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    for k in range(0, base, 3):
        words = texts[k].split(" ")
        texts.append(" ".join(words))
        for edits in (1, 3, 9):
            edited = list(words)
            for _ in range(edits):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append("\n".join(edited))
        texts.append(texts[k + 1] + "\t" + passage + " " + texts[k + 2])
    return [*texts, None, "", " \n\t ", "x", "ka ka " * 300, "one two three", "One  TWO\nthree", "\x1c a\x85b  c", "🙂 " * 20]
