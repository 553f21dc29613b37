"""All personal data in these tests is made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENTS, documents
from tidemark.llm import queries
from tidemark.llm.disclosure import KINDS, protected_values, sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD_TEXTS = [
    "a@b.c_x@d.org, é@x.yy é.é@x.y. A+b%c@x-y.z.", "a@b@c.d..e @x.y x@ y@z", "1.2.3.4.5.6.7.8 001.2.3.255 1.2.3.256 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111", "+1 (555) 010-9999, +49.30.123456 +1 2 +1234567890123456",
    "+1 4111111111111111 x", "😀 a@b.cc 😀 10.0.0.1\n+12 345 678 90", "4242424242424242\t5555 5555 5555 4444", "", None,
]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, pattern in enumerate(PLAIN.values()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == 0 or kind == 1 and max(map(int, match[0].split("."))) < 256
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn or kind == 3 and 9 <= len(digits) <= 15):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_values_found_by_pattern_match_a_plain_search(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS + ["".join(rng.choices("ab1234 .@+-()é", weights=[2, 2, 3, 3, 3, 3, 3, 4, 2, 2, 2, 1, 1, 1], k=200))
                         for _ in range(400)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    frame = frame.withColumn("v", protected_values(F.col("text")))
    for row in frame.collect():
        assert [(v.start, v.kind, v.end) for v in row.v] == plain_spans(row.text or "")
        assert all(row.text[v.start:v.end] == v.found for v in row.v)


@pytest.mark.parametrize(("part", "spans"), [
    ("a", 0), ("1", 0), ("1 ", 0), ("a.", 0), ("1.", 50_000), ("a@", 0), ("a@b.", 100_000), ("+1 ", 0), ("(1", 0),
    ("a@b.c ", 200_000)])
def test_long_texts_of_one_kind_end_soon(spark, part, spans):
    frame = spark.createDataFrame([(part * 200_000,)], "text string").select(protected_values(F.col("text")).alias("v"))
    assert frame.select(F.size("v")).first()[0] == spans


def corpus() -> list[tuple]:
    """Texts in which one nickname stands near one address only, and another name near many."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(300)]
    rows = []
    for i in range(400):
        text = rng.choices(words, k=60)
        if i % 20 == 0:
            text[30:30] = ["write", "to", "Zaphodus", "at", "zb@mail.example"]
        elif i % 7 == 0:
            text[20:20] = ["write", "to", "Commonname", "at", f"user{i}@mail.example"]
        elif i == 398:
            text[5:5] = ["Zaphodus", "left"]
        rows.append((i, " ".join(text), "en", "a", 0, "x"))
    return rows


def test_words_that_give_an_address_away_are_replaced(spark, monkeypatch):
    # In a corpus this small each address stands near a good part of all words.
    monkeypatch.setattr("tidemark.llm.disclosure.LEAST_BITS", 4.0)
    docs = spark.createDataFrame(corpus(), DOCUMENTS).withColumn("spans", F.lit("x"))
    got = sanitise(docs)
    assert got.columns == [*docs.columns, "sanitised"]
    terms = {row.text[s.start:s.end] for row in got.collect() for s in row.spans if KINDS[s.kind] == "term"}
    assert terms == {"Zaphodus"}
    texts = {r.doc_id: r.sanitised for r in got.collect()}
    assert len(texts) == 400
    assert not any("aphodus" in t or "mail.example" in t for t in texts.values())
    assert "Commonname at [EMAIL]" in texts[7]
    assert re.search(r"write to \S* ?at \[EMAIL\]", texts[0])
    assert " left" in texts[398]


def test_texts_stay_in_place_when_few_hold_a_disclosing_word(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.disclosure.LEAST_BITS", 4.0)
    spans = sanitise(spark.createDataFrame(corpus(), DOCUMENTS)).select("doc_id", "spans")
    plan = spans._jdf.queryExecution().executedPlan().toString()
    choosing = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert len(choosing) == 1
    assert "BroadcastHashJoin" in choosing[0]


def test_copies_of_one_text_disclose_nothing(spark):
    one = "Nowhere else stands Quuxmore 10.1.2.3 within these words"
    rows = [(i, one, "en", "a", 0, "x") for i in range(50)] + documents()
    got = sanitise(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(got) == len(rows)
    assert {tuple(s.kind for s in r.spans) for r in got if r.text == one} == {(1,)}
    assert all(r.sanitised == (r.text and r.text.replace("10.1.2.3", "[IP]")) for r in got)
    assert sanitise(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_spans_are_listed_by_document(spark, tmp_path):
    rows = [(i, text, "en", "a", 0, "x") for i, text in enumerate(ODD_TEXTS)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.personal_data_spans(spark, str(tmp_path)).collect():
        want = plain_spans(ODD_TEXTS[row.doc_id] or "")
        assert row.spans == ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in want)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(
            sum(kind == k for _, kind, _ in want) for k in range(4))
