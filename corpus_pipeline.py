"""The corpus pipeline: raw documents in, mixed and tokenized training data out.

Each stage takes the documents that the stage before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import merge_dropout, mixing, near_duplicates, quality, queries, toxicity
from tidemark.llm.storage import stored
from tidemark.sources.tables import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers of their language and source."""
    return quality.keep_good(docs)


def toxicity_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, as learnt from the labels."""
    labels = load_table(spark, sf_dir, "labels").select("doc_id", "toxic").filter(~queries.held_out())
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels), out="__toxicity")
    return scored.filter(F.col("__toxicity") < queries.TOXIC_FROM).select(*docs.columns)


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weights; one that is taken twice has two rows, numbered by ``__copy``."""
    # Documents travel as one column, so that theirs may have any names.
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"), F.struct(*docs.columns).alias("doc"))
    mix = mixing.schedule_mix(sized, queries.SOURCE_WEIGHTS, queries.BUDGET_SHARE, queries.MAX_REPEATS)
    return mixing.mixed_stream(mix).select("doc.*", F.col("copy").alias("__copy"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with merge-dropout, each copy with its own draws."""
    return merge_dropout.encode_with_dropout(docs, queries.tokenizer_file(queries.PIECE_MODEL), queries.DROPOUT,
                                             copy="__copy")


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("SimHash near-dedup", near_duplicate_filter),
    ("mixing sources to target weights", source_mix),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
