"""Made-up documents for the tests, with the odd cases every operator must take."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    """Random texts with exact and near copies, plus empty, null, blank and very long ones.

    The column ``size`` clashes with names that operators use themselves.
    """
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(12, 120))
        lines = [" ".join(words[j:j + 12]).capitalize() + "." for j in range(0, len(words), 12)]
        rows.append(["\n".join(lines), rng.choice(["en", "fr"]), rng.choice(["a", "b", "b", "b", "ü"])])
    rows += [list(rows[0]), list(rows[0]), [rows[1][0] + " Tail", "en", "b"]]
    rows += [["", "en", "a"], [None, "en", None], [" \t\n\x0b", None, "b"], ["One", None, None],
             [" ".join(rng.choices(vocabulary, k=30_000)), "en", "b"]]
    out = [(i * 7 % 1000, text, lang, source, len(text or ""), "x") for i, (text, lang, source) in enumerate(rows)]
    return [*out, out[3]]
