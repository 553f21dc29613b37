"""WARC archives of web pages: written by Spark's text writer, read back by boundary-chain verification.

A reader that starts in the middle of an archive cannot tell a record from a
payload that quotes one.  Tasks therefore list every place that looks like a
record, with the place where its successor would start.  Pointer jumping from
the start of each file then keeps the records on the chain: each round doubles
the distance that a pointer spans, and marks what the marked records point to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import open_system, scratch_folder, stored

MAGIC = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
ID = "urn:x-page:"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Equal payloads of at least this many bytes are stored once.
REVISIT_BYTES = 100
# Archives are scanned in ranges of this many bytes, by as many tasks as there are.
RANGE_BYTES = 8 << 20
# So much is read beyond a range for a header that begins in it; longer headers are read on.
HEADER_BYTES = 1 << 16
RECORD = ["page_id", "url", "record_type", "refers_to", "digest", "length", "payload"]
LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([^\r\n]*)", re.IGNORECASE)
FIELD = re.compile(rb"\r\n([A-Za-z0-9-]+):[ \t]*([^\r\n]*)")


def _header(line: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{line}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")


def write_archives(pages: DataFrame, folder: str | None = None) -> str:
    """Write a record per row of ``pages`` (page_id, url, html) and return the folder.

    Of equal payloads of ``REVISIT_BYTES`` or more, the one with the smallest
    id is a response and the others are revisits that refer to it.  A null
    payload counts as an empty one; rows without id are always responses.
    """
    folder = f"{folder or scratch_folder(pages.sparkSession, 'warc')}/archives"
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html")
    prints = stored(pages.filter("page_id is not null").select(
        "page_id", F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"))
        .filter(F.col("bytes") >= REVISIT_BYTES), "digests")
    first = stored(prints.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
                   .filter("refers_to < last").drop("last"), "first")
    revisits = stored(prints.join(first, "digest").filter("page_id > refers_to")
                      .select(F.col("page_id").alias("again"), "refers_to", F.col("digest").alias("of")).distinct(),
                      "revisits")
    digest = F.sha2(payload, 256)
    rows = pages.join(revisits, (F.col("page_id") == F.col("again")) & (digest == F.col("of")), "left")
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit("")))
    urn = F.concat(F.lit(f"<{ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    referred = F.concat(F.lit(f"<{ID}"), F.col("refers_to").cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(MAGIC.decode()), F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        _header("WARC-Record-ID", urn), _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        _header("WARC-Refers-To", referred), _header("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _header("X-Payload-Length", F.octet_length(payload)),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(body) + len(HTTP_HEAD)),
        F.lit("\r\n"), F.lit(HTTP_HEAD), body)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(folder)
    return folder


def _fields(head: bytes) -> dict[str, str]:
    return {k.decode().lower(): v.decode("utf-8", "replace") for k, v in FIELD.findall(head)}


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD`` from a whole record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix(f"<{ID}").removesuffix(">")
        return int(number) if number else None

    kind = fields["warc-type"]
    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
    return (page("warc-record-id"), fields.get("warc-target-uri"), kind, page("warc-refers-to"),
            fields["warc-payload-digest"].removeprefix("sha256:"), int(fields["x-payload-length"]), payload)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of the archives that are not empty."""
    return spark.read.format("binaryFile").load(folder).filter("length > 0").select("path", "length")


def candidate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, at, size, next`` for every place in the archives that looks like a record."""
    files = (archive_files(spark, folder).select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("long")))
        .alias("start")))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, start in zip(batch["path"], batch["start"], strict=True):
                system, path = open_system(uri)
                with system.open_input_file(path) as file:
                    data = file.read_at(RANGE_BYTES + HEADER_BYTES, start)
                    found, at, end, length = [], data.find(MAGIC), -1, None
                    while 0 <= at < RANGE_BYTES:
                        # Places before the same header end share it and its last length.
                        if end < at:
                            end = data.find(b"\r\n\r\n", at)
                            while end < 0 and (more := file.read_at(RANGE_BYTES, start + len(data))):
                                seen = len(data) - 3
                                data += more
                                end = data.find(b"\r\n\r\n", max(at, seen))
                            if end < 0:
                                break
                            length = None
                            for length in LENGTH.finditer(data, at, end):
                                pass
                        if length and length.start() > at and length[1].isdigit():
                            size = end + 4 + int(length[1]) - at
                            found.append((uri, start + at, size, start + at + size + len(RECORD_END)))
                        at = data.find(MAGIC, at + 1)
                yield pd.DataFrame(found, columns=["path", "at", "size", "next"])

    count = spark.sparkContext.defaultParallelism
    return files.repartition(2 * count).mapInPandas(scan, "path string, at long, size long, next long")


def chained_records(candidates: DataFrame) -> DataFrame:
    """Keep the candidates that the chain from the start of their file reaches.

    The first record's ``next`` is then the place where its file's chain ends.
    """
    links = stored(candidates.select("path", "at", "size", "next", (F.col("at") == 0).alias("reached")), "links")
    reached = links.filter("reached").count()
    while True:
        onward = links.select(F.col("path").alias("p"), F.col("at").alias("a"), F.col("next").alias("after"))
        marked = links.filter("reached").select(F.col("path").alias("q"), F.col("next").alias("b")).distinct()
        links = stored(
            links.join(onward, (F.col("path") == F.col("p")) & (F.col("next") == F.col("a")), "left")
            .join(marked, (F.col("path") == F.col("q")) & (F.col("at") == F.col("b")), "left")
            .select("path", "at", "size", F.coalesce("after", "next").alias("next"),
                    (F.col("reached") | F.col("b").isNotNull()).alias("reached")), "links")
        now = links.filter("reached").count()
        if now == reached:
            return links.filter("reached").select("path", "at", "size", "next")
        reached = now


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records in the archives: ``page_id, url, record_type, refers_to, digest, length, payload``.

    ``digest`` and ``length`` are those of the full payload as the header gives
    them; ``payload`` is null for revisits.  An archive whose records do not
    reach its end is an error.
    """
    records = chained_records(candidate_records(spark, folder))
    ends = records.filter("at = 0").select("path", "next")
    broken = archive_files(spark, folder).join(ends, "path", "left").filter("next is null or next != length").first()
    if broken:
        raise ValueError(f"{broken.path}: records lead to byte {broken.next or 0} of {broken.length}")
    count = spark.sparkContext.defaultParallelism

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, part in batch.groupby("path", sort=False):
                system, path = open_system(uri)
                with system.open_input_file(path) as file:
                    rows, held = [], 0
                    for at, size in zip(part["at"], part["size"], strict=True):
                        rows.append(parse_record(file.read_at(size, at)))
                        held += size
                        if held > RANGE_BYTES:
                            yield pd.DataFrame(rows, columns=RECORD).astype(object)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=RECORD).astype(object)

    return (records.repartition(2 * count, "path", F.floor(F.col("at") / RANGE_BYTES))
            .sortWithinPartitions("path", "at")
            .mapInPandas(read, "page_id long, url string, record_type string, refers_to long, digest string,"
                               " length long, payload binary"))
