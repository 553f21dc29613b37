"""Quality rules: text statistics, fixed base rules, and rejection of robust outliers.

Each document becomes a vector of four transformed statistics.  Per language
and source, a minimum-covariance-determinant estimate finds the centre and
spread of the most concentrated ``CORE`` share of documents, and documents too
far from it by Mahalanobis distance are rejected.

Estimates start from several centres and are refined by concentration steps
until they settle; the one with the smallest determinant is kept.  One step is
one aggregation: rows are summed per distance bin (sums and products combine
map-side), so the core's new mean and covariance follow from the few bins of
each group.  Estimates are stored small tables that Spark sends to the rows, so a
hot source is never gathered in one task.  All of it is built-in expressions.

A source with few rows says little about itself.  A document is therefore
judged by both its source and its whole language; the more rows a source has,
the more its own estimate counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
NO_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 5

# The least standard deviation of each transformed statistic: most documents
# have no symbol and no repeated line at all, and one of either is no outlier.
SPREAD_FLOOR = {"word_length": 0.10, "symbol_share": 0.06, "dup_line_share": 0.12,
                "repeat_share": 0.08}
FEATURES = tuple(SPREAD_FLOOR)
# The core covers just over half of a group, so that junk of equal kind may fill almost half of it.
CORE = 0.51
# Each estimate starts from the values below which these shares of a group's rows lie.
STARTS = (0.5, 0.2, 0.8)
# Steps end when no determinant changes by more than this share of it, or after so many.
SETTLED, MOST_STEPS = 0.01, 12
# With so many rows, a source's own estimate counts as much as that of its language.
TRUSTED_ROWS = 40
# Chance that a document of a normal group lies beyond the cutoff.
OUTLIER_CHANCE = 1e-6
BINS_PER_DOUBLING = 8


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs of characters other than ASCII white space.  Repeated words
    are those in some ``WINDOW_WORDS``-word window that the text holds twice or
    more, compared by 64-bit hash.  A null text counts as an empty one.
    """
    t, words, windows, order, starts = "__text", "__words", "__windows", "__order", "__starts"
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(NO_SPACE))
    window = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(WINDOW_WORDS)]))
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.filter(order, lambda x, i: (x["h"] == F.get(F.col(order), i - 1)["h"])
                        | (x["h"] == F.get(F.col(order), i + 1)["h"]))
    # A window covers the words up to the next repeated window, five at most.
    covered = F.transform(starts, lambda start, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get(F.col(starts), i + 1) - start, F.lit(WINDOW_WORDS))))
    return (docs.withColumn(t, F.coalesce(text, F.lit("")))
            .withColumn(words, F.array_remove(F.split(t, SPACE), ""))
            .withColumn("__lines", lines)
            .withColumn(windows, F.when(F.size(words) >= WINDOW_WORDS, window))
            .withColumn(order, F.when(F.size(F.array_distinct(windows)) < F.size(windows), by_hash))
            .withColumn(starts, F.sort_array(F.transform(repeated, lambda x: x["i"])))
            .withColumn("n_words", F.size(words).cast("long"))
            .withColumn("word_chars", F.char_length(F.array_join(words, "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(t, F.lit(SYMBOL)).cast("long"))
            .withColumn("n_dup_lines",
                        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
            .withColumn("n_lines", F.size("__lines").cast("long"))
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
            .drop(t, words, "__lines", windows, order, starts))


def base_failed() -> Column:
    """Too short, or more than a fifth of the words are repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def transformed() -> dict[str, Column]:
    """The statistics as vectors: free of the text's length, and damped where they pile up at zero."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"word_length": F.log1p(F.col("word_chars") / words),
            "symbol_share": F.log1p(F.col("n_symbols") / words),
            "dup_line_share": F.col("n_dup_lines") / lines,
            "repeat_share": F.col("n_repeat_words") / words}


def chi2_cdf(x: float, even_dof: int) -> float:
    """Chance that a chi-squared variable with an even number of degrees of freedom is below x."""
    half, term, total = x / 2, 1.0, 1.0
    for k in range(1, even_dof // 2):
        term *= half / k
        total += term
    return 1 - math.exp(-half) * total


def chi2_quantile(chance: float, even_dof: int) -> float:
    low, high = 0.0, 1e4
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if chi2_cdf(mid, even_dof) < chance else (low, mid)
    return high


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _cholesky(sums: DataFrame, scale: float) -> DataFrame:
    """Per group: the mean ``m_i`` and the Cholesky factor ``l_ij`` of the floored covariance.

    Covariances are scaled by ``scale``, as a trimmed core understates the
    spread, and each variance gets its floor on top.
    """
    out = sums.withColumn("rows", F.col("n") / CORE)
    for i, f in enumerate(FEATURES):
        out = out.withColumn(f"m_{i}", F.col(f"s_{i}") / F.col("n"))
    for i, j in _pairs():
        cov = scale * (F.col(f"q_{i}_{j}") / F.col("n") - F.col(f"m_{i}") * F.col(f"m_{j}"))
        if i == j:
            cov = F.greatest(cov, F.lit(0.0)) + SPREAD_FLOOR[FEATURES[i]] ** 2
        rest = sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        # Exact arithmetic keeps each pivot at its floor or above; rounding may not.
        value = (F.sqrt(F.greatest(cov - rest, F.lit(0.5 * SPREAD_FLOOR[FEATURES[i]] ** 2)))
                 if i == j else (cov - rest) / F.col(f"l_{j}_{j}"))
        out = out.withColumn(f"l_{i}_{j}", value)
    spread = reduce(lambda a, b: a * b, [F.col(f"l_{i}_{i}") for i in range(len(FEATURES))])
    return out.select("__group", "__start", "rows", (spread * spread).alias("determinant"),
                      *[f"m_{i}" for i in range(len(FEATURES))], *[f"l_{i}_{j}" for i, j in _pairs()])


def _distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add each estimate's other columns and ``distance``, the squared Mahalanobis distance, for the row's group."""
    out = rows.join(estimate, "__group")
    for i, f in enumerate(FEATURES):
        rest = sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z_{i}", (F.col(f) - F.col(f"m_{i}") - rest) / F.col(f"l_{i}_{i}"))
    square = reduce(lambda a, b: a + b, [F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(FEATURES))])
    return out.withColumn("distance", square).select(*rows.columns, "__start", "rows", "distance")


def _core_sums(rows: DataFrame, rank: Column) -> DataFrame:
    """Per group, count, sums and products over the ``CORE`` share of rows of lowest ``rank`` bin.

    The last bin's sums are weighted so that only the rows still needed count.
    """
    sums = ([F.count(F.lit(1)).alias("n")]
            + [F.sum(f).alias(f"s_{i}") for i, f in enumerate(FEATURES)]
            + [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"q_{i}_{j}") for i, j in _pairs()])
    bins = rows.withColumn("__bin", rank).groupBy("__group", "__start", "__bin").agg(*sums)
    group = Window.partitionBy("__group", "__start")
    before = group.orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    needed = CORE * F.sum("n").over(group) - F.coalesce(F.sum("n").over(before), F.lit(0))
    core = (bins.withColumn("__needed", needed).filter("__needed > 0")
            .withColumn("__weight", F.least(F.lit(1.0), F.col("__needed") / F.col("n"))))
    names = [c for c in bins.columns if not c.startswith("__")]
    return core.groupBy("__group", "__start").agg(*[F.sum(F.col(c) * F.col("__weight")).alias(c) for c in names])


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Per group and start, where that share of each statistic ends, with the floors as spread.

    Values are taken to a quarter of their floor, from counts per value.
    """
    value = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.round(F.col(f) / (SPREAD_FLOOR[f] / 4)).cast("long").alias("v"))
        for i, f in enumerate(FEATURES)]))
    counts = (rows.select("__group", value.alias("x")).select("__group", "x.i", "x.v")
              .groupBy("__group", "i", "v").count())
    each = Window.partitionBy("__group", "i")
    upto = counts.withColumn("__share", F.sum("count").over(each.orderBy("v")) / F.sum("count").over(each))

    def centre(share: float) -> list[Column]:
        return [(F.min(F.when((F.col("i") == i) & (F.col("__share") >= share), F.col("v"))) * (SPREAD_FLOOR[f] / 4))
                .alias(f"m_{i}") for i, f in enumerate(FEATURES)]

    starts = [upto.groupBy("__group").agg(*centre(share)).withColumn("__start", F.lit(k))
              for k, share in enumerate(STARTS)]
    return reduce(DataFrame.unionByName, starts).select(
        "__group", "__start", F.lit(0.0).alias("rows"), F.lit(0.0).alias("determinant"),
        *[f"m_{i}" for i in range(len(FEATURES))],
        *[F.lit(SPREAD_FLOOR[FEATURES[i]] if i == j else 0.0).alias(f"l_{i}_{j}") for i, j in _pairs()])


def _smallest_estimates(vectors: DataFrame) -> DataFrame:
    """The estimate with the smallest determinant of each group; one small row each."""
    dims = len(FEATURES)
    scale = CORE / chi2_cdf(chi2_quantile(CORE, dims), dims + 2)
    rank = F.round(BINS_PER_DOUBLING * F.log2(F.col("distance") + 0.01)).cast("int")
    # A few rows for each source: in one file, so that Spark sees how small they are and sends them to the rows.
    estimate = stored(_first_estimates(vectors).repartition(1), "estimate")
    for _ in range(MOST_STEPS):
        before = estimate.select("__group", "__start", F.col("determinant").alias("__before"))
        sums = _core_sums(_distance(vectors, estimate).drop("rows"), rank)
        estimate = stored(_cholesky(sums, scale).repartition(1), "estimate")
        change = F.abs(F.col("determinant") - F.col("__before")) / F.col("determinant")
        if (estimate.join(before, ["__group", "__start"]).agg(F.max(change)).first()[0] or 0) <= SETTLED:
            break
    least = estimate.groupBy("__group").agg(F.min_by(F.struct(*estimate.columns[1:]), F.struct("determinant", "__start"))
                                            .alias("e"))
    return stored(least.select("__group", "e.*").repartition(1), "estimate")


def robust_outliers(stats: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``distance`` and ``outlier`` to rows that carry the columns of ``text_statistics``.

    ``distance`` is the weighted geometric mean of a row's squared distances, at
    least 1 each, from the estimates of its source and of its language.  The source's
    weight is n / (n + ``TRUSTED_ROWS``) for n rows.  A null language or source is a
    group like any other.  ``stats`` should be a stored table, as each
    concentration step reads it again.
    """
    own = F.to_json(F.struct(F.col(lang).alias("lang"), F.col(source).alias("source")))
    # No source's name, null included, equals that of the whole language.
    whole = F.to_json(F.struct(F.col(lang).alias("lang"), F.lit(True).alias("whole")))
    vectors = stats.select(F.explode(F.array(own, whole)).alias("__group"), *[c.alias(f) for f, c in transformed().items()])
    estimate = _smallest_estimates(vectors)
    rows = stats.withColumns({**transformed(), "__group": whole})
    rows = (_distance(rows, estimate).drop("__start", "rows").withColumnRenamed("distance", "__language")
            .withColumn("__group", own))
    weight = F.col("rows") / (F.col("rows") + TRUSTED_ROWS)
    both = F.exp(weight * F.log(F.greatest("distance", F.lit(1.0)))
                 + (1 - weight) * F.log(F.greatest("__language", F.lit(1.0))))
    return (_distance(rows, estimate).withColumn("distance", both)
            .withColumn("outlier", F.col("distance") > chi2_quantile(1 - OUTLIER_CHANCE, len(FEATURES)))
            .drop("__group", "__start", "__language", "rows", *FEATURES))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` with its statistics, ``distance``, ``base_failed`` and ``kept``.

    Input needs ``doc_id, text, lang, source``; each row is judged by itself, so
    repeated rows get equal verdicts.  An empty or null text fails the base rules.
    """
    stats = stored(text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text"), "stats")
    return (robust_outliers(stats).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~F.col("outlier")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, unchanged."""
    verdict = judge_documents(docs)
    return docs.join(verdict.filter("kept").select(F.col("doc_id").alias("__id")).distinct(),
                     F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
