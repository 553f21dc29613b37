"""License scans: notice phrases and identifier tags by Aho-Corasick, expressions by shunting-yard.

The text is reduced to its lower-case words.  One automaton finds the places
where the words of a notice phrase stand, and the identifier tags.  What
follows a tag in the text is read as a license expression: identifiers joined
by ``AND``, ``OR`` and ``WITH``, with brackets.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

# Notice phrases and the licenses that they name.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Phrases beyond the base ones: names of licenses, and words that open their notices.
MORE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "bsl-1.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0-1.0",
}
TAG = "spdx license identifier"
# Identifiers that expressions may name, in lower case.
IDENTIFIERS = frozenset("""
0bsd afl-3.0 agpl-3.0 agpl-3.0-only agpl-3.0-or-later apache-1.1 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause
bsd-4-clause bsl-1.0 cc-by-3.0 cc-by-4.0 cc-by-nc-3.0 cc-by-nc-4.0 cc-by-nc-nd-4.0 cc-by-nc-sa-4.0 cc-by-nd-4.0
cc-by-sa-3.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 cddl-1.1 cpl-1.0 ecl-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 gfdl-1.3
gpl-1.0 gpl-2.0 gpl-2.0+ gpl-2.0-only gpl-2.0-or-later gpl-3.0 gpl-3.0+ gpl-3.0-only gpl-3.0-or-later isc lgpl-2.0
lgpl-2.1 lgpl-2.1+ lgpl-2.1-only lgpl-2.1-or-later lgpl-3.0 lgpl-3.0+ lgpl-3.0-only lgpl-3.0-or-later lppl-1.3c mit
mit-0 mpl-1.1 mpl-2.0 ms-pl ms-rl mulanpsl-2.0 ncsa odbl-1.0 ofl-1.1 openssl osl-3.0 postgresql psf-2.0 python-2.0
ruby unlicense upl-1.0 vim w3c wtfpl x11 zlib zpl-2.1
""".split())
# Labels that differ from the identifier.
LABELS = {"apache-2.0": "apache-2", "cc-by-nc-4.0": "cc-by-nc", "gpl-2.0": "gpl-2", "gpl-2.0-only": "gpl-2",
          "gpl-2.0-or-later": "gpl-2", "gpl-2.0+": "gpl-2", "gpl-3.0": "gpl-3", "gpl-3.0-only": "gpl-3",
          "gpl-3.0-or-later": "gpl-3", "gpl-3.0+": "gpl-3"}
# An identifier of the text's own may stand for a license that has none.
OWN_IDENTIFIER = "licenseref-"
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# How sure a find makes: a valid expression after a tag, a phrase.
EXPRESSION_SCORE, PHRASE_SCORE = 1.0, 0.8

TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
TAG_IN_TEXT = re.compile(r"SPDX[^A-Za-z0-9\x80-\U0010ffff]+License[^A-Za-z0-9\x80-\U0010ffff]+Identifier[ \t]*:",
                         re.IGNORECASE | re.ASCII)
# Bytes that are no part of a word become spaces; those of other scripts stay.
TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256))
RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string,"
          " labels string, expressions array<string>, score double")


def _is_license(word: str) -> bool:
    return word in IDENTIFIERS or word.startswith(OWN_IDENTIFIER)


def postfix(text: str, at: int = 0) -> list[str]:
    """The expression that stands at ``at``, operators after their operands; empty if there is none.

    Reading stops at the first word that cannot continue it, so prose may
    follow, also prose that begins like an operator.
    """
    out: list[str] = []
    waiting: list[str] = []
    need_operand, depth = True, 0
    while match := TOKEN.match(text, at):
        word = match[1].lower().rstrip(".")
        if need_operand and word == "(":
            waiting.append(word)
            depth += 1
        elif need_operand and (_is_license(word) or waiting[-1:] == ["with"] and word not in "()"):
            out.append(word)
            need_operand = False
        elif not need_operand and word == ")" and depth:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
            depth -= 1
        elif not need_operand and word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                out.append(waiting.pop())
            waiting.append(word)
            need_operand = True
        else:
            break
        at = match.end()
    if depth or not out:
        return []
    if need_operand:
        waiting.pop()
    return out + waiting[::-1]


def licenses(expression: list[str]) -> set[str]:
    """The labels of all licenses in a postfix expression; exceptions, which stand before ``with``, are none."""
    return {LABELS.get(word, word) for word, follower in zip(expression, [*expression[1:], ""], strict=True)
            if word not in PRECEDENCE and follower != "with"}


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, *MORE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """One text's row of ``RESULT``; a null text counts as an empty one."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").lower().translate(TO_WORDS).split()
    line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    base, starts, more, tagged = set(), [], set(), False
    last_end = last_word = 0
    for end, phrase in _automaton().iter(line):
        if phrase == TAG:
            tagged = True
        elif phrase in PHRASES:
            start = end - len(phrase) - 1
            last_word += line.count(" ", last_end, start) if start >= last_end else -line.count(" ", start, last_end)
            last_end = start
            starts.append(last_word)
            base.add(PHRASES[phrase])
        else:
            more.add(MORE_PHRASES[phrase])
    expressions = []
    for match in TAG_IN_TEXT.finditer(text) if tagged else ():
        if expression := postfix(text, match.end()):
            expressions.append(" ".join(expression))
            more |= licenses(expression)
    score = EXPRESSION_SCORE if expressions else PHRASE_SCORE if base or more else 0.0
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | more)), expressions, score)


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id`` and, per row, what ``scan`` finds in the whole text.

    ``n_base``, ``first_word`` and ``last_word`` tell the places of the base
    phrases; ``labels`` adds other phrases and the licenses of expressions,
    which ``expressions`` holds with operators after their operands.
    """
    names = ["doc_id", *[c.split()[0] for c in RESULT.split(", ")]]

    def scan_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *scan(t)) for i, t in zip(batch["doc_id"], batch["text"], strict=True)]
            out = pd.DataFrame(rows, columns=names)
            yield out.astype({"first_word": "Int64", "last_word": "Int64", "doc_id": "object"})

    kind = docs.select(doc_id).dtypes[0][1]
    given = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return given.mapInPandas(scan_all, f"doc_id {kind}, {RESULT}")
