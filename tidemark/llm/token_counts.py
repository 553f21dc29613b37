"""Token counts per section from one encoding of the whole document.

Encoding sections one by one gives other tokens at their edges.  Here a
document is encoded once, its tokens' byte spans are joined to the spans of
its sections, and a rule allocates the tokens that cross a boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.chunks import ChunkEncoder

# Where a token that crosses a boundary counts: with the section of its first
# byte, with that of its last one, or with each in proportion to its bytes.
RULES = ("first", "last", "shared")


def allocate(token_bytes: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section; ``ends`` are the sections' ends in bytes, in order, the text's end last."""
    token_ends = np.cumsum(token_bytes)
    if rule == "shared":
        upto = np.interp(ends, np.concatenate([[0], token_ends]), np.arange(len(token_ends) + 1))
    elif rule == "first":
        upto = np.searchsorted(token_ends - token_bytes, ends, "left")
    else:
        upto = np.searchsorted(token_ends, ends, "right")
    return np.diff(upto, prepend=0)


def line_ends(text: bytes) -> np.ndarray:
    """The ends of the text's lines, each with its line break."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if text.endswith(b"\n") else np.append(ends, len(text))


def section_token_counts(docs: DataFrame, tokenizer_json: str, rule: str = "first",
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id, section, n_bytes, n_tokens``, a row for each line of each document.

    Sections are numbered from 0.  Over a document the counts add up to its
    tokens under every rule.  An empty or null text is one section without
    tokens.  ``n_tokens`` is a double, as ``shared`` gives parts of tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    kind = docs.select(doc_id).dtypes[0][1]
    given = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ChunkEncoder(tokenizer_json)
        for batch in batches:
            ids, ends, tokens = [], [], []
            # The encoder takes many texts at once, which is much faster than one by one.
            for doc, content, codes in zip(batch["doc_id"].to_numpy(object), batch["text"],
                                           encoder.encode(batch["text"]), strict=True):
                ends.append(line_ends(content.encode("utf-8")))
                sizes = encoder.token_bytes[np.frombuffer(codes, "<u4")]
                tokens.append(allocate(sizes, ends[-1], rule))
                ids.append(doc)
            if ids:
                n = [len(e) for e in ends]
                yield pd.DataFrame({
                    "doc_id": np.repeat(np.array(ids, object), n),
                    "section": np.concatenate([np.arange(k) for k in n]),
                    "n_bytes": np.concatenate([np.diff(e, prepend=0) for e in ends]),
                    "n_tokens": np.concatenate(tokens).astype(float)})

    return given.mapInPandas(count, f"doc_id {kind}, section int, n_bytes long, n_tokens double")
