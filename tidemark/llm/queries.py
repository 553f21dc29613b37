"""The corpus jobs: one function ``(spark, folder) -> DataFrame`` per operator, over whole tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (disclosure, licences, merge_dropout, mixing, near_duplicates, quality, token_counts,
                          token_files, toxicity, vector_codes, warc)
from tidemark.llm.storage import stored
from tidemark.sources.tables import load_table

# Sources in order of their names have these weights in turn.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
TOXIC_FROM = 0.7
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
DROPOUT = 0.1
END_OF_DOCUMENT = 2
BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out() -> Column:
    """A third of the documents, by id, that the toxicity model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def as_hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, in the order of serving."""
    sizes = stored(load_table(spark, base, "documents")
                   .select("doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    mix = mixing.schedule_mix(sizes, SOURCE_WEIGHTS, BUDGET_SHARE, MAX_REPEATS)
    return (mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "virtual_finish")
            .orderBy("virtual_finish"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The chance that each document is toxic, learnt from the labels of the others."""
    docs = load_table(spark, base, "documents").select("doc_id", "text")
    labels = load_table(spark, base, "labels").select("doc_id", "toxic").filter(~held_out())
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def tokens_by_section(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole text."""
    return token_counts.section_token_counts(load_table(spark, base, "documents"),
                                             tokenizer_file(BYTE_BPE).decode())


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of each document and whether it passes the base rules and the outlier test."""
    return (quality.judge_documents(load_table(spark, base, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "distance"))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash of each document's word shingles and its group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(load_table(spark, base, "documents"), SHINGLE_WORDS,
                                                   SIMHASH_RADIUS)
    return groups.select("doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages as WARC records and list what is read back."""
    records = warc.read_archives(spark, warc.write_archives(load_table(spark, base, "pages")))
    full = F.col("record_type") == "response"
    return records.select(
        "page_id", F.when(full, F.octet_length("payload")).otherwise(F.col("length")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", "refers_to")


def licence_labels(spark: SparkSession, base: str) -> DataFrame:
    """The licenses that each document names, and where the notice phrases stand."""
    return licences.scan_licences(load_table(spark, base, "documents"))


def token_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and list what is read back."""
    manifest = token_files.write_token_files(load_table(spark, base, "documents"),
                                             tokenizer_file(BYTE_BPE).decode(), END_OF_DOCUMENT)
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens",
                                                         F.crc32("ids").alias("ids_crc32"))


def dropout_tokens(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece tokens of each document with some merges dropped, checked to decode to the text."""
    return merge_dropout.encode_with_dropout(load_table(spark, base, "documents"), tokenizer_file(PIECE_MODEL),
                                             DROPOUT)


def vector_code_errors(spark: SparkSession, base: str) -> DataFrame:
    """The code of each embedding, and how far the vectors of each label lie from what their codes stand for."""
    codes, codebooks = vector_codes.compress(load_table(spark, base, "embeddings"), keep=("label",))
    codes = stored(codes, "codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("__label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """How much personal data of each kind a document holds, and where."""
    found = disclosure.sanitise(load_table(spark, base, "documents").select("doc_id", "text"))
    kinds = F.array(*[F.lit(kind) for kind in disclosure.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])),
                            ",")

    def number(place: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == place)).cast("long")

    counts = [number(place).alias(f"n_{kind}") for place, kind in enumerate(disclosure.PATTERNS)]
    by_pattern = F.filter("spans", lambda s: s["kind"] < len(disclosure.PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
