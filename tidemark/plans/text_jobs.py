"""Jobs over free text lines (``text_feed``): word counts, batch and windowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import space_tokens, word_tokens
from tidemark.sources.tables import load_table


def word_count(df: DataFrame, tokens) -> DataFrame:
    """Occurrences of each token; counting is combined map-side before the shuffle."""
    return (df.select(F.explode(tokens).alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def window_word_count(df: DataFrame, tokens, ts: str, size: str) -> DataFrame:
    """Occurrences of each token per tumbling window of ``ts``."""
    return (df.select(F.window(ts, size).alias("window"), F.explode(tokens).alias("word"))
            .groupBy("window", "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "word", "count"))


def batch_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each space-separated token over all lines."""
    return word_count(load_table(spark, base, "text_feed"), space_tokens("line"))


def stream_window_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Space-separated token counts per 5 s of arrival time."""
    return window_word_count(load_table(spark, base, "text_feed"), space_tokens("line"),
                             "arrival_ts", "5 seconds")


def normalized_window_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased word counts per 5 s of arrival time."""
    return window_word_count(load_table(spark, base, "text_feed"), word_tokens("line"),
                             "arrival_ts", "5 seconds")
