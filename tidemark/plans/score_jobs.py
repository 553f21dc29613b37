"""Jobs over class scores (``class_scores``): maxima, ranks and the group-maximum join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ranking
from tidemark.sources.tables import load_table


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "class_scores")


def class_max_score(spark: SparkSession, base: str) -> DataFrame:
    """The maximum score of each class (null when all its scores are null)."""
    return ranking.group_max(_scores(spark, base), "class", "score", out="max_score")


def class_top_scores(spark: SparkSession, base: str) -> DataFrame:
    """The best-scoring rows of each class, ties kept."""
    return ranking.top_in_group(_scores(spark, base), "class", "score", k=1)


def class_max_join(spark: SparkSession, base: str) -> DataFrame:
    """Pupils joined to their own class's maximum, kept where they reach it."""
    return ranking.join_group_max(_scores(spark, base), "class", "score") \
        .select("name", "class", "max")


def class_max_join_by_value(spark: SparkSession, base: str) -> DataFrame:
    """Pupils joined to every class whose maximum equals their score, whatever their class."""
    return ranking.join_group_max(_scores(spark, base), "class", "score", match_group=False) \
        .select("name", "class", "max")


# Rank within class by score, highest first, null scores last: 1 plus the rows
# of the class with a strictly higher score, from per-(class, score) counts.
SCORE_RANK_SQL = """
WITH counts AS (
    SELECT class, score, count(*) AS n FROM class_scores GROUP BY class, score
), ranks AS (
    SELECT class, score,
           1 + COALESCE(SUM(n) OVER (PARTITION BY class ORDER BY score DESC NULLS LAST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rank
    FROM counts
)
SELECT s.name, s.class, s.score, CAST(r.rank AS INT) AS rank
FROM class_scores s JOIN ranks r ON s.class = r.class AND s.score <=> r.score
"""


def score_rank_job(spark: SparkSession, base: str) -> DataFrame:
    """Pupils ranked within their class; the table is queried by name through a view."""
    _scores(spark, base).createOrReplaceTempView("class_scores")
    return spark.sql(SCORE_RANK_SQL).withColumn("rank", F.col("rank").cast("int"))
