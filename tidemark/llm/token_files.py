"""Token-id files of independent zstandard frames with a seek table.

A file holds the documents of one range of ids, one frame each, then a table
of the documents' ids and a seek table in the layout of the Zstandard seekable
format: the size of every frame before and after compression and a checksum.
Both tables are skippable frames, so plain zstandard tools read the files too,
and a reader decompresses only the documents it is asked for.

Tasks write under names of their own, and a written manifest lists the files
of the attempts that counted.  Files of lost or repeated attempts are not in it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.chunks import ChunkEncoder
from tidemark.llm.storage import open_system, scratch_folder, stored
from tidemark.operators.sequence import plan_seq_buckets, with_seq_bucket
from tidemark.session import settings

SKIPPABLE_TABLE, SKIPPABLE_SEEK, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
FILE_ROWS = 20_000
# A task writes several files, as it encodes faster the more pieces it has seen.
FILES_PER_TASK = 4
# Texts reach the writing tasks in batches of so many bytes: Spark and Python both hold whole batches in memory.
BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Stands for a null document id, and sorts before all others.
NO_ID = -(2**63)
MANIFEST = "bucket int, path string, n_docs long, n_tokens long"


class TokenFileWriter:
    """Writes documents' ids, 16 bits wide where the vocabulary allows."""

    def __init__(self, uri: str, wide: bool):
        system, path = open_system(uri)
        self.uri, self.out, self.kind = uri, system.open_output_stream(path, compression=None), "<u4" if wide else "<u2"
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.docs: list[int] = []
        self.frames: list[tuple[int, int, int]] = []
        self.n_tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        raw = ids.astype(self.kind).tobytes()
        frame = self.compressor.compress(raw)
        self.out.write(frame)
        self.docs.append(doc_id)
        self.frames.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.n_tokens += len(ids)

    def close(self) -> tuple[str, int, int]:
        table = struct.pack("<B", np.dtype(self.kind).itemsize) + np.array(self.docs, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_TABLE, len(table)) + table)
        seek = np.array(self.frames, "<u4").tobytes() + struct.pack("<IBI", len(self.frames), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK, len(seek)) + seek)
        self.out.close()
        return self.uri, len(self.docs), self.n_tokens


def read_documents(uri: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield position, document id and token ids, of all documents or of the wanted ids only."""
    system, path = open_system(uri)
    with system.open_input_file(path) as file:
        size = file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError(f"{uri} has no seek table with checksums")
        seek_at = size - 9 - 12 * count
        frames = np.frombuffer(file.read_at(12 * count, seek_at), "<u4").reshape(-1, 3).astype(np.int64)
        table = file.read_at(1 + 8 * count, seek_at - 8 - 1 - 8 * count)
        kind, docs = f"<u{table[0]}", np.frombuffer(table[1:], "<i8")
        starts = np.cumsum(frames[:, 0]) - frames[:, 0]
        chosen = range(count) if wanted is None else np.flatnonzero(np.isin(docs, list(wanted)))
        decompressor = zstandard.ZstdDecompressor()
        for i in chosen:
            packed, full, checksum = frames[i].tolist()
            raw = decompressor.decompress(file.read_at(packed, int(starts[i])), max_output_size=full)
            if len(raw) != full or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
                raise ValueError(f"document {docs[i]} in {uri} is damaged")
            yield int(i), int(docs[i]), np.frombuffer(raw, kind)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) into files; return the stored manifest.

    Files and the documents in them are in ascending ``doc_id`` order, rows
    without id first, and ``end_id`` ends each document.  Rows that share an id
    are ordered by text.  A null text counts as an empty one.
    """
    folder = folder or scratch_folder(docs.sparkSession, "tokens")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    buckets = plan_seq_buckets(rows, "doc_id", target_rows=FILE_ROWS)
    files = len(buckets.bounds) + 1
    ordered = (with_seq_bucket(rows, buckets, "doc_id", "bucket")
               .repartitionByRange(max(1, files // FILES_PER_TASK), "bucket").sortWithinPartitions("bucket", "doc_id", "text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, current = ChunkEncoder(tokenizer_json), None, None
        wide = max(len(encoder.token_bytes), end_id + 1) > 1 << 16
        done = []
        for batch in batches:
            for bucket, doc_id, ids in zip(batch["bucket"], batch["doc_id"], encoder.encode(batch["text"]), strict=True):
                if bucket != current:
                    if writer:
                        done.append((current, *writer.close()))
                    writer = TokenFileWriter(f"{folder}/{bucket:08d}-{uuid.uuid4().hex}.zst", wide)
                    current = bucket
                writer.add(doc_id, np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)))
        if writer:
            done.append((current, *writer.close()))
            yield pd.DataFrame(done, columns=["bucket", "path", "n_docs", "n_tokens"])

    with settings(docs.sparkSession, BATCHES):
        return stored(ordered.mapInPandas(write, MANIFEST), "manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in the files.

    ``start`` is the number of ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    # One row per file: the running total is over these only.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                held, size = [], 0
                for _, doc_id, ids in read_documents(path):
                    held.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start += len(ids)
                    size += len(ids)
                    if size > 1 << 21:
                        yield pd.DataFrame(held, columns=["doc_id", "start", "n_tokens", "ids"])
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=["doc_id", "start", "n_tokens", "ids"])

    return (files.select("path", "start").repartition(max(1, manifest.count()))
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
            .withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))))
