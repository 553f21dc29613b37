from __future__ import annotations

import random

from tests.llm.texts import DOCUMENTS, documents
from tidemark.llm.repetition import runs_of, strongest_run, text_runs, with_runs


def plain_runs(words: list, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """Try every period at every place."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - i
            run = words[i:i + length]
            if end > i and length >= max(least, repeats * period) and not any(
                    run[p:] == run[:-p] for p in range(1, period)):
                found.append((i, length, period))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng: random.Random) -> list[str]:
    words, letters = [], "abcdefgh"[:rng.choice([1, 2, 3, 8])]
    for _ in range(rng.randint(0, 12)):
        words += rng.choices(letters, k=rng.randint(1, 5)) * rng.choice([1, 1, 2, 4, 6])
    return words


def test_runs_match_trying_every_period():
    rng = random.Random(3)
    for _ in range(1500):
        words = repetitive_words(rng)
        want = plain_runs(words)
        assert sorted(runs_of([ord(w) for w in words]), key=lambda r: (r[0], r[2])) == want
        found, kept = text_runs(" ".join(words))
        assert [tuple(r) for r in found.tolist()] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert kept == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_one_long_run_in_a_long_text():
    words = [f"w{i}" for i in range(30_000)] + [f"v{i % 7_000}" for i in range(70_000)]
    found, kept = text_runs("\n".join(words))
    assert found.tolist() == [[30_000, 70_000, 7_000]]
    assert kept == " ".join(words[:37_000])


def test_documents_keep_their_columns_and_odd_rows(spark):
    rng = random.Random(4)
    rows = documents(20) + [(900 + i, " ".join(repetitive_words(rng)), "en", "a", 0, "x") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = with_runs(docs).withColumn("best", strongest_run("runs"))
    assert got.columns == [*docs.columns, "runs", "collapsed", "best"]
    rows = got.collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = (row.text or "").encode().split()
        want = plain_runs(words) if len(words) < 1000 else []
        assert [tuple(r) for r in row.runs] == want
        best = max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row.best and tuple(row.best)) == best
    assert with_runs(docs.limit(0)).count() == 0
    again = with_runs(got.drop("text").withColumnRenamed("collapsed", "text"))
    assert again.columns.count("runs") == 1
