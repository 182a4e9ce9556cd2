"""Small made-up documents with the odd cases every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, size string, spans int, n_words int"


def documents(seed: int = 1, copies: int = 12) -> list[tuple]:
    """Texts of random words: plain, nearly equal, sharing lines and passages; null, empty, blank, repeated and long ones."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "né", "su") for b in ("ta", "ro", "vi", "x,", "zu")]

    def prose(n: int) -> list[str]:
        return [rng.choice(words) + str(rng.randrange(9)) for _ in range(n)]

    passage, line, base = " ".join(prose(30)), " ".join(prose(6)), prose(120)
    texts = [None, "", " \t\n ", "one", "One", "two words", "x" * 5000, "ab " * 9000, "\n".join([line] * 70)]
    for k in range(copies):
        near = list(base)
        for _ in range(k % 4):
            near[rng.randrange(len(near))] = "changed" + str(k)
        texts += [" ".join(near), " ".join(prose(40)) + f"\n {line.upper() if k % 2 else line}\t\n{passage} " + " ".join(prose(9))]
    texts += [texts[-1], texts[-1].replace(" ", "  "), " ".join(prose(3000))]
    rows = [(i * 7 % 1009 - 3, t, [None, "a", "b", "c"][i % 4], "clash", 1, 2) for i, t in enumerate(texts)]
    return rows
