"""Document fingerprints: weighted SimHash, and search by permuted block tables.

Each distinct word votes on every bit with the bit's sign in the word's hash.
Its weight grows with its length and, damped, with how often it occurs, so
that the short words every text shares decide little.

To search, a fingerprint's bits are cut into blocks.  Fingerprints within the
radius agree in all but ``radius`` blocks at least, so tables keyed by every
choice of the other blocks find all of them; candidates are then compared exactly.
"""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

BITS = 64
BLOCKS = 6
RADIUS = 3
PIECE = 1 << 14


def fingerprint(text: str | None) -> int:
    """The text's SimHash as a signed 64-bit integer; 0 for a text without words."""
    counts = Counter((text or "").lower().encode("utf-8", "surrogatepass").split())
    words = list(counts)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    lengths = np.fromiter(map(len, words), np.float32, len(words))
    weights = (1 + np.log(np.fromiter(counts.values(), np.float32, len(words)))) * lengths
    votes = np.zeros(BITS, np.float64)
    for i in range(0, len(words), PIECE):
        signs = np.unpackbits(hashes[i:i + PIECE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += 2.0 * (weights[i:i + PIECE] @ signs.astype(np.float32)) - weights[i:i + PIECE].sum()
    return int(np.packbits(votes > 0, bitorder="little").view(np.int64)[0])


def likeness(a: str, b: str) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / BITS


def with_fingerprints(df: DataFrame, outs: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column in ``outs`` under the name given there; null counts as empty.

    Texts that the row before also has are not fingerprinted again, so texts
    can be compared with their neighbours at little cost.
    """
    @F.pandas_udf("array<long>")
    def prints(rows: pd.Series) -> pd.Series:
        found, last = [], {}
        for texts in rows:
            last = {text: last[text] if text in last else fingerprint(text) for text in texts}
            found.append([last[text] for text in texts])
        return pd.Series(found, dtype=object)

    return (df.withColumn("__prints", prints(F.array(*outs)))
            .withColumns({out: F.get("__prints", i) for i, out in enumerate(outs.values())}).drop("__prints"))


def find_near(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Return all pairs ``query, fingerprint, distance`` that differ in ``radius`` bits or fewer.

    Both inputs have a column ``fingerprint``; equal values count once.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = []
        for number, kept in enumerate(itertools.combinations(range(blocks), blocks - radius)):
            mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in kept)
            signed = mask - 2**BITS if mask >> (BITS - 1) else mask
            keys.append(F.struct(F.lit(number).alias("table"),
                                 F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long")).alias("key")))
        return (df.select("fingerprint").dropna().distinct()
                .select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("at"))
                .select(name, "at.*"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (tables(queries, "query").join(tables(fingerprints, "fingerprint"), ["table", "key"])
            .select("query", "fingerprint", distance.alias("distance")).filter(F.col("distance") <= radius).distinct())


def count_near(fingerprints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Per distinct query fingerprint, ``n_near``: the documents within the radius, its own included."""
    sizes = stored(fingerprints.groupBy("fingerprint").count(), "sizes")
    return (find_near(queries, sizes, radius).join(sizes, "fingerprint")
            .groupBy("query").agg(F.sum("count").alias("n_near")))
