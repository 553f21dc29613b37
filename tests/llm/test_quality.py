from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENTS, documents
from tidemark.llm import quality
from tidemark.llm.quality import chi2_cdf, chi2_quantile, judge_documents, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_form(spark):
    texts = [r[1] for r in documents()] + [
        "a b c d e a b c d e", "a a a a a a a", "a a a a a", "x\n\nx\n x\nx \n\t\n\t\n", "# *$ %&|<> é#",
        "a b c d e f g a b c d e f g h a b c d e", "a b c d", " 1 2 3 4 5 \n1 2 3 4 5", "x\r\nx\r\nx"]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in text_statistics(frame).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_statistics(texts[r.i]), texts[r.i]


def test_chi_squared_values():
    assert chi2_cdf(9.487729, 4) == pytest.approx(0.95, abs=1e-6)
    assert chi2_quantile(0.99, 6) == pytest.approx(16.811894, abs=1e-5)


STATS = ("doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long,"
         " n_dup_lines long, n_lines long, n_repeat_words long")


def test_estimate_ignores_a_cluster_of_junk(spark):
    """A fifth of the rows are junk alike; plain means would hide them."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(500):
        junk = i % 5 == 0
        words = int(rng.integers(100, 400))
        rows.append((i, "en", "a" if i % 2 else None, words, int(words * rng.normal(4.5, 0.2)),
                     int(words * 0.9) if junk else int(rng.integers(0, 3)), 0, 10, 0))
    stats = spark.createDataFrame(rows, STATS)
    got = {r.doc_id for r in quality.robust_outliers(stats).filter("outlier").collect()}
    assert got == {i for i in range(500) if i % 5 == 0}


def clean_row(rng: np.random.Generator, doc_id: int, source: str) -> tuple:
    words = int(rng.integers(100, 400))
    return doc_id, "en", source, words, int(words * rng.normal(4.5, 0.2)), int(rng.integers(0, 3)), 0, 10, 0


def test_copies_of_junk_may_fill_a_third_of_a_group(spark):
    """Made-up statistics: every third row of one source is the same junk."""
    rng = np.random.default_rng(5)
    rows = [(i, "en", "a", 200, 900, 180, 0, 10, 0) if i % 3 == 0 else clean_row(rng, i, "a") for i in range(600)]
    got = quality.robust_outliers(spark.createDataFrame(rows, STATS)).filter("outlier").collect()
    assert {r.doc_id for r in got} == set(range(0, 600, 3))


def test_small_sources_are_judged_by_their_whole_language(spark):
    """Made-up statistics: one small source is all junk, another has four copies of junk and a clean row."""
    rng = np.random.default_rng(6)
    rows = [clean_row(rng, i, "large" if i % 2 else "larger") for i in range(200)]
    rows += [(i, "en", "junk" if i < 305 else "mixed", 200, 900, 180, 0, 10, 0) for i in range(300, 309)]
    rows.append(clean_row(rng, 309, "mixed"))
    got = quality.robust_outliers(spark.createDataFrame(rows, STATS)).filter("outlier").collect()
    assert {r.doc_id for r in got} == set(range(300, 309))


def outliers(spark, rows: list[tuple]) -> set[int]:
    return {r.doc_id for r in quality.robust_outliers(spark.createDataFrame(rows, STATS)).filter("outlier").collect()}


def test_one_more_row_changes_no_verdict(spark):
    """Made-up statistics: a source of tables full of signs beside plain ones, at sizes around the trusted one."""
    rng = np.random.default_rng(8)
    plain = [clean_row(rng, i, "plain") for i in range(400)]
    tables = [(1000 + i, "en", "tables", 200, 900, int(rng.integers(100, 140)), 0, 10, 0) for i in range(400)]
    few, more = outliers(spark, plain + tables[:39]), outliers(spark, plain + tables[:40])
    assert len(few ^ more) <= 1
    assert outliers(spark, plain + tables) == set()


def test_verdicts_match_trying_every_core(spark):
    """A plain minimum-determinant estimate over all halves of a small group."""
    floors, dims = np.array(list(quality.SPREAD_FLOOR.values())), len(quality.FEATURES)
    for seed in range(3):
        rng = np.random.default_rng(seed)
        rows = [clean_row(rng, i, "a") for i in range(9)]
        rows += [(i, "en", "a", 200, 900, int(rng.integers(150, 190)), i % 2 * 8, 10, 0) for i in range(9, 13)]
        x = np.array([[np.log1p(r[4] / r[3]), np.log1p(r[5] / r[3]), r[6] / r[7], r[8] / r[3]] for r in rows])
        scale = quality.CORE / chi2_cdf(chi2_quantile(quality.CORE, dims), dims + 2)
        covariances = [(scale * np.cov(x[list(c)].T, bias=True) + np.diag(floors**2), x[list(c)].mean(axis=0))
                       for c in itertools.combinations(range(13), 7)]
        spread, centre = min(covariances, key=lambda c: np.linalg.det(c[0]))
        distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread), x - centre)
        want = set(np.flatnonzero(distance > chi2_quantile(1 - quality.OUTLIER_CHANCE, dims)).tolist())
        assert outliers(spark, rows) == want == {9, 10, 11, 12}


def test_every_row_gets_a_verdict(spark):
    docs = spark.createDataFrame(documents(), DOCUMENTS)
    judged = judge_documents(docs)
    assert judged.count() == docs.count()
    assert judged.filter("kept is null or base_failed is null or (base_failed and kept)").count() == 0
    assert judged.filter(F.col("n_words").between(12, 200) & ~F.col("kept")).count() == 0
    assert judge_documents(docs.limit(0)).count() == 0
