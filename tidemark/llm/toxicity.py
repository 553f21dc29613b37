"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

N-grams are hashed into a fixed number of buckets.  A bucket's ratio compares
how many toxic and how many clean training documents hold it.  The buckets
whose ratio is most certain become features, present or absent, scaled by
their ratio; a logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

ORDERS = (3, 4, 5)
BUCKET_BITS = 19
FEATURES = 2048
# The classifier learns from this many labelled rows at most, chosen by a hash
# of their ids.  This bounds what training sends to tasks and to the driver.
TRAINING_ROWS = 12_000
STEPS = 300
# Texts are hashed in pieces of this many characters, overlapping by an n-gram.
PIECE = 1 << 18


def gram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of all character n-grams of the lower-cased text, in pieces, with repeats."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, max(1, len(chars) - 1), PIECE):
        piece = chars[start:start + PIECE + max(ORDERS) - 1]
        code = piece
        for n in range(2, max(ORDERS) + 1):
            if len(piece) < n:
                break
            code = code[:-1] * np.uint32(16777619) + piece[n - 1:]
            if n in ORDERS:
                yield (code * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)


def distinct_buckets(text: str | None, slots: np.ndarray) -> np.ndarray:
    """The text's buckets, each once; ``slots`` is scratch space with one number per bucket."""
    found = np.concatenate([*gram_buckets(text), np.zeros(0, np.uint32)])
    places = np.arange(len(found), dtype=np.int32)
    slots[found] = places
    return found[slots[found] == places]


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has one number per bucket, zero for those that are no features."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        hits = [b[self.weights[b] != 0] for b in gram_buckets(text)]
        present = np.unique(np.concatenate([*hits, np.zeros(0, np.uint32)]))
        total = float(self.weights[present].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _bucket_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of either label per bucket, summed over the task's rows."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    slots = np.zeros(1 << BUCKET_BITS, np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            counts[int(label), distinct_buckets(text, slots)] += 1
    held = np.flatnonzero(counts.sum(axis=0))
    for i in range(0, len(held), 50_000):
        part = held[i:i + 50_000]
        yield pd.DataFrame({"bucket": part, "clean": counts[0, part], "toxic": counts[1, part]})


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; a row lists the features it has."""
    x = np.zeros((len(rows), len(ratios)), np.float32)
    for i, present in enumerate(rows):
        x[i, present] = ratios[present]
    y = labels.astype(np.float32)
    rate = 1 / (0.25 * float((x * x).sum(axis=1).mean()) + 1e-3)
    w = ahead = np.zeros(len(ratios), np.float32)
    b = b_ahead = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    t = 1.0
    for _ in range(STEPS):
        off = 1 / (1 + np.exp(-np.clip(x @ ahead + b_ahead, -30, 30))) - y
        w_next = ahead - rate * (x.T @ off / len(y) + 1e-4 * ahead)
        b_next = b_ahead - 5 * rate * float(off.mean())
        t_next = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead = w_next + (t - 1) / t_next * (w_next - w)
        b_ahead = b_next + (t - 1) / t_next * (b_next - b)
        w, b, t = w_next, b_next, t_next
    return w, b


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Rows without id or label teach nothing; a document labelled more than once
    is toxic if any label says so.  Without both kinds of labels, the model
    has no features and gives every text the share of toxic labels.
    """
    chosen = (labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # At most TRAINING_ROWS ids and labels are broadcast.
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("text", F.col("label").cast("int").alias("label")), "training")
    sizes = dict(rows.groupBy("label").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    if not n_toxic or not n_clean:
        return ToxicityModel(weights, float(np.log((n_toxic + 1) / (n_clean + 1))))
    ratio = F.log(((F.col("toxic") + 1) / (n_toxic + 2)) / ((F.col("clean") + 1) / (n_clean + 2)))
    certainty = F.abs(F.col("ratio")) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    top = (rows.mapInPandas(_bucket_counts, "bucket int, clean long, toxic long")
           .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
           .withColumn("ratio", ratio).orderBy(certainty.desc(), "bucket").limit(FEATURES)
           .select("bucket", "ratio").collect())
    buckets = np.array([r["bucket"] for r in top], np.int64)
    ratios = np.array([r["ratio"] for r in top], np.float32)
    number = np.full(1 << BUCKET_BITS, -1, np.int32)
    number[buckets] = np.arange(len(buckets))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        slots = np.zeros(1 << BUCKET_BITS, np.int32)
        found = (number[distinct_buckets(t, slots)] for t in texts)
        return pd.Series([np.sort(f[f >= 0]) for f in found])

    # The order of the rows must not depend on the tasks that made them.
    present = (rows.select(features("text").alias("x"), "label").orderBy("label", F.xxhash64("x")).toPandas())
    w, bias = fit_weights([np.asarray(x, np.int64) for x in present["x"]], present["label"].to_numpy(), ratios)
    weights[buckets] = w * ratios
    return ToxicityModel(weights, bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the chance (0 to 1) that the whole text is toxic; a null text counts as empty."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(out, scores(F.col(text)))
