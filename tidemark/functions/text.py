"""Tokenizers for free text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def space_tokens(line: str | Column) -> Column:
    """Tokens of ``line`` split on the single space character, as an array.

    Leading and inner empty tokens stay and trailing ones go, so ``" a  b  "``
    gives ``["", "a", "", "b"]``; an empty line gives one empty token and a
    line of spaces only gives none.  Tabs and punctuation stay inside tokens.
    """
    text = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(text)
    return F.when((text != "") & (stripped == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, " ", -1))


# Separator of ``word_tokens``: any run of characters other than ASCII
# letters, digits and underscore.
NON_WORD = "[^A-Za-z0-9_]+"


def word_tokens(line: str | Column) -> Column:
    """Lower-cased words of ``line``, split on runs of non-word characters, empties dropped."""
    text = F.col(line) if isinstance(line, str) else line
    return F.array_remove(F.split(F.lower(text), NON_WORD, -1), "")
