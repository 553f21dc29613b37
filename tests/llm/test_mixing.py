from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENTS, documents
from tidemark.llm import mixing
from tidemark.llm.mixing import mixed_stream, schedule_mix, word_count

WEIGHTS = (5.0, 2.0, 1.0)


def plain_targets(sizes: dict, share: float, repeats: int) -> dict:
    """Hand out the budget by weight; cut at the limit and share out the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), sum(sizes.values()) * share, set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= sizes[s] * repeats}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        for s in full:
            target[s] = sizes[s] * repeats
            left -= target[s]
        open_ -= full
    return target


def sized(spark):
    return spark.createDataFrame(documents(), DOCUMENTS).withColumn("size", word_count("text")).drop("text")


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0])
def test_each_source_comes_near_its_target(spark, monkeypatch, share):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 5)
    docs = sized(spark)
    rows = schedule_mix(docs, WEIGHTS, budget_share=share).collect()
    assert len(rows) == docs.count()
    sizes, largest, taken = Counter(), defaultdict(int), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert r.taken in (0, r.size, 2 * r.size)
    want = plain_targets(sizes, share, 2)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s] / 2 + 1e-6


def test_stream_serves_sources_by_weight_in_order(spark):
    docs = (spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(10).cast("long").alias("size"),
                                     F.concat(F.lit("s"), F.col("id") % 3).alias("source")))
    stream = [r.source for r in mixed_stream(schedule_mix(docs, WEIGHTS, budget_share=0.4)).collect()]
    assert len(stream) == pytest.approx(1200, abs=3)
    for end in (200, 600, 1200):
        part = Counter(stream[:end])
        assert [part[s] / end for s in ("s0", "s1", "s2")] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)


def test_reruns_agree_and_empty_input_works(spark):
    docs = sized(spark)
    a, b = (sorted(map(str, schedule_mix(d, WEIGHTS).select("doc_id", "taken").collect()))
            for d in (docs, docs.repartition(7)))
    assert a == b
    assert schedule_mix(docs.limit(0), WEIGHTS).count() == 0


def test_words_are_split_at_ascii_space_only(spark):
    texts = [(None, 0), ("", 0), (" \t", 0), ("a\x0bb\x0cc", 3), ("a\xa0b \x1c", 2)]
    frame = spark.createDataFrame(texts, "text string, n long")
    assert frame.filter(word_count("text") != F.col("n")).count() == 0
