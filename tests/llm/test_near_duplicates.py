from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENTS, documents
from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import (keep_one_of_each, near_duplicate_groups, near_links,
                                          shingle_fingerprint)
from tidemark.llm.storage import stored


def plain_fingerprint(text: str, k: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], radius: int) -> dict[int, int]:
    """The smallest position that each position reaches."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in range(len(values))}


@pytest.mark.parametrize("text", ["", " \t", "One", "A b", "a B c", "É é ñ x\x0by\x0cz " * 9, "ß\xa0a b c d"])
def test_fingerprint_matches_plain_form(text):
    assert shingle_fingerprint(text, 3) % 2**64 == plain_fingerprint(text, 3)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5000, 200 + i) for i in range(50)]
    links = chain + star + [(9, 9), (7, 8), (8, 7), (7, 8)]
    rng.shuffle(links)
    got = {r.vertex: r.root for r in connected_components(
        spark.createDataFrame(links, "u long, v long")).collect()}
    want = {i: 100 for i in range(101, 161)} | {i: 200 for i in [*range(201, 250), 5000]} | {8: 7}
    assert got == want
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


@pytest.mark.parametrize("parts", [1, 2, 4, 8])
def test_tiles_lose_no_link(spark, monkeypatch, parts):
    rng = random.Random(parts)
    values = {rng.getrandbits(64) for _ in range(250)}
    for v in list(values)[:60]:
        near = v
        for _ in range(5):
            near ^= 1 << rng.randrange(64)
            near ^= 1 << rng.randrange(64)
            values.add(near)
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    monkeypatch.setattr("tidemark.llm.near_duplicates._parts", lambda count: parts)
    monkeypatch.setattr("tidemark.llm.near_duplicates.TILE_LIMIT", 40)
    frame = stored(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {r.vertex: r.root for r in connected_components(near_links(frame, 2)).collect()}
    want = {values[i]: values[r] for i, r in plain_groups([v % 2**64 for v in values], 2).items() if r != i}
    assert got == want


def test_groups_of_documents_match_all_pairs(spark):
    rows = documents()
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCUMENTS), 3, 2).collect()
    ordered = sorted(rows, key=lambda r: r[0])
    prints = [plain_fingerprint(r[1] or "", 3) for r in ordered]
    want = sorted((ordered[i][0], prints[i], ordered[r][0]) for i, r in plain_groups(prints, 2).items())
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(documents() + [(None, "no id here", "en", "a", 10, "x")] * 2, DOCUMENTS)
    kept = keep_one_of_each(docs, 3, 2)
    assert kept.columns == docs.columns
    groups = near_duplicate_groups(docs.dropna(subset=["doc_id"]), 3, 2)
    assert kept.dropna(subset=["doc_id"]).count() == groups.select("component_id").distinct().count()
    assert kept.filter("doc_id is null").count() == 1
    assert keep_one_of_each(docs.limit(0), 3, 2).count() == 0
    assert groups.filter(F.col("doc_id") < F.col("component_id")).count() == 0
