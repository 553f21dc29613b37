"""SimHash near-duplicates by exact comparison of tiles of fingerprints.

Two fingerprints within a few bits of each other also have nearly the same
number of set bits, in the whole word and in each part of it.  Fingerprints
are therefore laid out in tiles by the bit counts of their parts.  Only tiles
whose counts differ by no more than the radius in total are paired, and each
such pair is compared exactly with exclusive-or and bit counts.  More
fingerprints mean more parts, so tiles stay small at any size of input.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored

BITS = 64
SEED = 42
# Rows aimed at per tile on average, and rows held by one tile at most.
TILE_ROWS = 1024
TILE_LIMIT = 4096
# How many tiles evenly spread fingerprints fill, by the number of parts: the
# counts of a part of n bits take about 2.07 * sqrt(n) values.
TILES = {parts: (2.07 * (BITS / parts) ** 0.5) ** parts for parts in (1, 2, 4, 8, 16)}
# Votes and comparisons are made in pieces of about this many numbers.
PIECE = 1 << 20


def shingle_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set
    if it is set in over half of the shingles' XXH64 values.  A shorter text is
    one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), PIECE // BITS):
        piece = hashes[i:i + PIECE // BITS].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, text: str = "text",
                     out: str = "fingerprint") -> DataFrame:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, fingerprints(F.col(text)))


def _parts(count: int) -> int:
    return next((p for p, tiles in TILES.items() if count <= TILE_ROWS * tiles), max(TILES))


def _bit_counts(fingerprint: str, parts: int) -> list[Column]:
    width = BITS // parts
    mask = F.lit((1 << width) - 1 if width < BITS else -1).cast("long")
    return [F.bit_count(F.shiftrightunsigned(fingerprint, i * width).bitwiseAND(mask)) for i in range(parts)]


def _near_steps(parts: int, radius: int) -> list[tuple[int, ...]]:
    """Differences in bit counts that sum up to the radius at most, one of each mirrored pair."""
    steps = {(0,) * parts}
    for _ in range(radius):
        steps |= {s[:i] + (s[i] + d,) + s[i + 1:] for s in steps for i in range(parts) for d in (-1, 1)}
    return sorted(s for s in steps if s >= (0,) * parts)


def _spanning_links(x: np.ndarray, y: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what direct links within the radius join, fewer than there are fingerprints."""
    found = [np.zeros((2, 0), np.int64)]
    rows = max(1, PIECE // len(y))
    for i in range(0, len(x), rows):
        # Bits are counted on unsigned numbers, as numpy counts those of the absolute value.
        differing = (x[i:i + rows, None] ^ y[None, :]).view(np.uint64)
        a, b = np.nonzero(np.bitwise_count(differing) <= radius)
        found.append(np.stack([a + i, b]))
    a, b = np.concatenate(found, axis=1)
    values, at = np.unique(np.concatenate([x, y]), return_inverse=True)
    a, b, root = at[a], at[len(x) + b], np.arange(len(values))
    while True:
        low = np.minimum(root[a], root[b])
        lower = root.copy()
        np.minimum.at(lower, a, low)
        np.minimum.at(lower, b, low)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    hung = np.flatnonzero(root != np.arange(len(values)))
    return values[hung], values[root[hung]]


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``u, v`` that connect all distinct fingerprints differing in ``radius`` bits or fewer.

    ``fingerprints`` is a stored table with one row per value in column
    ``fingerprint``.  Connections are complete, but a cluster yields a few
    links per member and tile rather than all of its pairs.
    """
    parts = _parts(fingerprints.count())
    key = F.xxhash64(*[F.col(f"__c{i}") for i in range(parts)])
    counted = fingerprints.select("fingerprint", *[
        c.alias(f"__c{i}") for i, c in enumerate(_bit_counts("fingerprint", parts))])
    names = [f"__c{i}" for i in range(parts)]
    sizes = stored(counted.groupBy(*names).count().withColumn("__key", key)
                   .select("__key", F.ceil(F.col("count") / TILE_LIMIT).alias("__pieces")), "sizes")
    tiles = stored(counted.withColumn("__key", key).join(sizes, "__key")
                   .withColumn("__piece", F.pmod(F.xxhash64("fingerprint"), "__pieces"))
                   .groupBy(*names, "__piece").agg(F.collect_list("fingerprint").alias("x")), "tiles")
    steps = F.explode(F.array(*[F.struct(*[F.lit(d).alias(f"d{i}") for i, d in enumerate(s)])
                                for s in _near_steps(parts, radius)])).alias("step")
    moved = [(F.col(f"__c{i}") + F.col(f"step.d{i}")).alias(f"__c{i}") for i in range(parts)]
    same = F.lit(True)
    for i in range(parts):
        same = same & (F.col(f"step.d{i}") == 0)
    others = (tiles.select("*", steps)
              .select(*moved, F.col("x").alias("y"), F.col("__piece").alias("__other"), same.alias("__same")))
    pairs = tiles.join(others, names).filter("not __same or __piece <= __other").select("x", "y")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for x, y in zip(batch["x"], batch["y"], strict=True):
                u, v = _spanning_links(np.asarray(x, np.int64), np.asarray(y, np.int64), radius)
                if len(u):
                    yield pd.DataFrame({"u": u, "v": v})

    return pairs.mapInPandas(compare, "u long, v long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, radius: int, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked;
    ``component_id`` is the smallest id that a document reaches over links, its
    own included.  Repeated rows are repeated in the result.  Null ids never
    name a group unless it has no other; texts without words form one group.
    """
    rows = stored(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                   shingle_words).drop("text"), "fingerprints")
    values = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "values")
    roots = connected_components(near_links(values, radius))
    rooted = stored(values.join(roots, F.col("fingerprint") == F.col("vertex"), "left")
                    .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "roots")
    groups = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "groups")
    named = stored(rooted.join(groups, "root").select("fingerprint", "component_id"), "named")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Drop all but the document with the smallest ``doc_id`` of each group of near-duplicates.

    Of repeated rows one stays.  A null id is replaced by a hash of the text for
    the comparison only.
    """
    own = docs.withColumn("__id", F.coalesce("doc_id", F.xxhash64("text")))
    groups = near_duplicate_groups(own, shingle_words, radius, doc_id="__id")
    first = stored(groups.filter("doc_id = component_id").select(F.col("doc_id").alias("__id")).distinct(), "kept")
    return own.join(first, "__id", "left_semi").dropDuplicates(["__id"]).select(*docs.columns)
