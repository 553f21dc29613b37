"""Licenses, toxicity, fingerprints and archives."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest
import xxhash
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENTS, documents
from tidemark.llm import fingerprints, toxicity, warc
from tidemark.llm.licences import PHRASES, licenses, postfix, scan, scan_licences
from tidemark.llm.storage import stored


def test_expressions_follow_precedence():
    assert postfix("MIT or Apache-2.0 AND BSD-3-Clause") == ["mit", "apache-2.0", "bsd-3-clause", "and", "or"]
    both = postfix("(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND ISC and more")
    assert both == ["mit", "gpl-2.0", "classpath-exception-2.0", "with", "or", "isc", "and"]
    assert licenses(both) == {"mit", "gpl-2", "isc"}
    for bad in ("", "AND MIT", "(MIT", ")", "see the file LICENSE", "(MIT or)"):
        assert postfix(bad) == []
    assert postfix("MIT is fine") == postfix("MIT or whatever") == ["mit"]
    assert postfix("x LicenseRef-own.", 1) == ["licenseref-own"]


def test_long_expressions_and_many_tags_end_soon():
    """Made-up notices far beyond any real one."""
    brackets = " AND ".join(["(MIT OR ISC)"] * 1000)
    tag = "SPDX-License-Identifier: "
    assert scan(tag + brackets)[5] == "isc,mit"
    assert scan(tag + "(" * 100_000 + "MIT")[5] == ""
    started = time.process_time()
    assert scan(tag * 400_000 + "MIT")[6] == ["mit"]
    assert time.process_time() - started < 20


def plain_places(text: str) -> tuple[int, list[int]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [i for i in range(len(words)) for p in PHRASES if words[i:i + len(p.split())] == p.split()]


def test_phrases_are_found_where_their_words_stand():
    """Made-up notices with phrases side by side, overlapping, broken and within words."""
    rng = random.Random(2)
    parts = [*" the mit license ,.\n", "under", "Under the MIT License", "cc by", "nc", "CC-BY-NC", "apache",
             "license version 2", "Apache License, Version 2.0", "É", "x"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) + rng.choice([" ", " ", "", "-"]) for _ in range(rng.randint(0, 25)))
        n_words, places = plain_places(text)
        got = scan(text)
        assert got[:4] == (n_words, len(places), min(places, default=None), max(places, default=None)), text


def test_tags_add_labels(spark):
    text = "Intro.\n// SPDX-License-Identifier: (GPL-3.0-only OR MIT)\nUnder the MIT license."
    assert scan(text)[4:] == ("mit", "gpl-3,mit", ["gpl-3.0-only mit or"], 1.0)
    assert scan("SPDX-License-Identifier: see the file LICENSE")[5:] == ("", [], 0.0)
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
    assert scan(notice)[4:] == ("", "mit", [], 0.8)
    assert scan(None) == (0, 0, None, None, "", "", [], 0.0)
    docs = spark.createDataFrame(documents(), DOCUMENTS)
    assert scan_licences(docs).count() == docs.count()


def test_toxicity_on_held_out_documents(spark):
    """Made-up insults hidden in random syllables."""
    rng = random.Random(8)
    sounds = ["ba", "re", "to", "lin", "sa", "mu", "ka", "den"]
    rows = []
    for i in range(900):
        words = ["".join(rng.choices(sounds, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 90))]
        toxic = int(rng.random() < 0.2)
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgface", "Vilekreep", "quimwit"]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.filter("doc_id % 3 != 1"))
    scored = toxicity.with_toxicity(docs.filter("doc_id % 3 = 1"), model).collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in scored) / len(scored) > 0.97
    odd = spark.createDataFrame(documents(), DOCUMENTS)
    assert toxicity.with_toxicity(odd, model).filter("score between 0 and 1").count() == odd.count()
    assert toxicity.train(docs, docs.filter("toxic = 0")).score("any text") < 0.5
    assert toxicity.train(docs, docs.limit(0)).score(None) == 0.5


def plain_fingerprint(text: str) -> int:
    """Each distinct word votes with its weight on each bit, one by one."""
    votes = [0.0] * 64
    for word, n in Counter((text or "").lower().encode().split()).items():
        h = xxhash.xxh64_intdigest(word)
        for bit in range(64):
            votes[bit] += len(word) * (1 + math.log(n)) * (1 if h >> bit & 1 else -1)
    value = sum(1 << bit for bit in range(64) if votes[bit] > 0)
    return value - 2**64 if value >= 2**63 else value


def test_fingerprints_are_the_votes_of_words(spark):
    docs = spark.createDataFrame(documents(), DOCUMENTS).coalesce(1).withColumn("again", F.lag("text").over(
        Window.orderBy("doc_id", "text")))
    got = fingerprints.with_fingerprints(docs, {"text": "a", "again": "b"}).withColumn("like", fingerprints.likeness("a", "b"))
    for r in got.collect():
        assert (r.a, r.b) == (plain_fingerprint(r.text), plain_fingerprint(r.again))
        assert r.like == 1 - ((r.a ^ r.b) & (2**64 - 1)).bit_count() / 64
    assert fingerprints.with_fingerprints(docs.limit(0), {"text": "a"}).count() == 0


def test_block_tables_find_all_within_the_radius(spark):
    rng = random.Random(6)
    values = [rng.getrandbits(64) for _ in range(300)]
    for v in values[:80]:
        for flips in (1, 3, 4):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    values = [v - 2**64 if v >= 2**63 else v for v in values]
    frame = stored(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {(r.query, r.fingerprint, r.distance) for r in fingerprints.find_near(frame.limit(100), frame).collect()}
    asked = {r.fingerprint for r in frame.limit(100).collect()}
    distance = {(a, b): ((a ^ b) & (2**64 - 1)).bit_count() for a in asked for b in values}
    assert got == {(a, b, d) for (a, b), d in distance.items() if d <= 3}


def test_archives_reject_records_quoted_in_payloads(spark, monkeypatch, scratch):
    """Made-up pages, some of which quote whole records, with equal payloads among them."""
    monkeypatch.setattr(warc, "RANGE_BYTES", 3000)
    monkeypatch.setattr(warc, "HEADER_BYTES", 1000)
    quote = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rng = random.Random(3)
    html = ["<p>" + "é" * rng.randint(0, 900) + quote * (i % 4) + str(i % 40) for i in range(150)]
    html[3] = html[4] = html[5] = "x" * 100
    html[6] = html[7] = "x" * 99
    rows = [(i, f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)]
    rows += [(200, None, None), (201, "u", ""), (None, "u", "y" * 200), (0, rows[0][1], html[0])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = warc.read_archives(spark, warc.write_archives(pages, scratch)).collect()
    first = {}
    for i, _, h in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(h or "", i)
    want = Counter()
    for i, _, h in rows:
        data = (h or "").encode()
        again = i is not None and len(data) >= 100 and first[h] != i
        want[i, len(data), hashlib.sha256(data).hexdigest(), first[h] if again else None,
             None if again else data] += 1
    assert Counter((r.page_id, r.length, r.digest, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in got) == want
    assert all((r.record_type == "revisit") == (r.payload is None) for r in got)


def test_archives_with_long_headers_are_read_whole(spark, monkeypatch, scratch):
    """Made-up pages, one with a very long address; then a record cut off on purpose."""
    monkeypatch.setattr(warc, "RANGE_BYTES", 3000)
    monkeypatch.setattr(warc, "HEADER_BYTES", 1000)
    rows = [(i, "u" * (9000 if i == 3 else 9), f"page {i}") for i in range(12)]
    folder = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), scratch)
    got = warc.read_archives(spark, folder).collect()
    assert sorted((r.page_id, r.url, bytes(r.payload).decode()) for r in got) == rows
    cut = f"{scratch}/cut"
    spark.createDataFrame([("WARC/1.1\r\nContent-Length: 50\r\n\r\nshort",)], "value string").write.text(cut)
    with pytest.raises(ValueError, match="records lead to byte"):
        warc.read_archives(spark, cut)


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], DOCUMENTS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(pages, scratch)).count() == 0
    assert scan_licences(docs).filter(F.lit(True)).count() == 0
