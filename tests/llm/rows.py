"""Small documents made up for the tests, with the odd rows that real tables hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, score string, part int, row long"


def documents(n: int = 60, seed: int = 3) -> list[tuple]:
    """Random sentences, near and exact copies of some, and rows with nulls, blanks, repeated
    ids, one very long text and columns named like results."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(3, 90))) for _ in range(n)]
    for k in range(0, n, 6):
        words = texts[k].split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(texts[k].upper())
    texts += [None, None, "", "  \n\t ", "one", "One", "It's  ok...\n\n x,y", " a   b",
              "x" * 70_000 + " " + " ".join(draw.choices(vocabulary, k=3000)), "<|endoftext|> a b"]
    rows = [(k, t, "en", "s", 1, 2) for k, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (7, "another text under a used id", None, None, None, None),
                   (None, texts[0], "en", "s", 1, 2), (None, None, None, None, None, None)]
