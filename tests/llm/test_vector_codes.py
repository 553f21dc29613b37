from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tidemark.llm import queries, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_codes(rows: list[tuple], parts: int = 4, entries: int = 256, rounds: int = 4):
    """Codebooks, and per row its code and error, by comparing each part with every entry."""
    usable = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
              if v and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(usable[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in usable]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        own = [[nearest(p, c[p])[1] for p in range(parts)] for c in cut]
        for p in range(parts):
            for k in range(len(books[p])):
                members = [c[p] for c, o in zip(cut, own, strict=True) if o[p] == k]
                if members:
                    books[p][k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    return books, sorted((i or -1, bytes(k for _, k in f), sum(d for d, _ in f), label or -1)
                         for (i, _, label), f in zip(usable, found, strict=True))


def vectors(n: int, seed: int = 1) -> list[tuple]:
    """Clustered and repeated vectors with ties, nulls and values that are not numbers."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(9)]
    rows = []
    for i in range(n):
        vector = [float(np.float32(x + rng.choice([0, 0, 0.01, 0.2]) * rng.gauss(0, 1))) for x in rng.choice(centres)]
        rows.append((i * 37 % 1009, vector, rng.choice([1, 2, None])))
    rows += [rows[3], rows[3], (None, rows[5][1], 1), (2000, None, 1), (2001, [], 2),
             (2002, [*rows[0][1][:-1], None], 2), (2003, [*rows[0][1][:-1], float("nan")], 2),
             (2004, [*rows[0][1][:-1], float("-inf")], None)]
    return rows


@pytest.mark.parametrize("n", [40, 500])
def test_codes_match_comparing_all_entries(spark, n):
    rows = vectors(n)
    codes, codebooks = vector_codes.compress(spark.createDataFrame(rows, VECTORS), keep=("label",))
    books, want = plain_codes(rows)
    assert codebooks.tolist() == books
    assert sorted((r.vec_id or -1, bytes(r.code), r.error, r.label or -1) for r in codes.collect()) == want


def test_grid_keeps_every_nearest_entry(monkeypatch):
    rng = np.random.default_rng(2)
    monkeypatch.setattr(vector_codes, "CELLS", 50)
    for spread in (3, 100, 2000, 1 << 24):
        entries = rng.integers(-spread, spread, (60, 5))
        parts = np.concatenate([rng.integers(-spread, spread, (300, 5)), entries, entries + 1])
        book = vector_codes.NearestEntry(entries)
        for _ in range(2):
            index, distance = book(parts)
            every = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
            assert (index == every.argmin(axis=1)).all()
            assert (distance == every.min(axis=1)).all()


def test_empty_tables_and_unequal_vectors(spark):
    codes, codebooks = vector_codes.compress(spark.createDataFrame([(1, None, 1)], VECTORS))
    assert codes.columns == ["vec_id", "code", "error"]
    assert codes.count() == codebooks.size == 0
    with pytest.raises(ValueError, match="4 to 8"):
        vector_codes.compress(spark.createDataFrame([(1, [0.0] * 4, 1), (2, [0.0] * 8, 1)], VECTORS))


def test_errors_are_summed_by_label(spark, tmp_path):
    rows = vectors(300)
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.vector_code_errors(spark, str(tmp_path)).collect()
    sums: dict = {}
    for row in plain_codes(rows)[1]:
        sums[row[3]] = sums.get(row[3], 0) + row[2]
    assert sorted((r.vec_id or -1, r.code, r.error, r.label_error) for r in got) == sorted(
        (i, code.hex(), error, sums[label]) for i, code, error, label in plain_codes(rows)[1])
