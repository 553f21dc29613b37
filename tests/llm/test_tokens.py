from __future__ import annotations

import json
import os
import random

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import DOCUMENTS, documents
from tidemark.llm import token_files
from tidemark.llm.chunks import ChunkEncoder
from tidemark.llm.merge_dropout import MergeDropout, encode_with_dropout
from tidemark.llm.queries import BYTE_BPE, PIECE_MODEL, tokenizer_file
from tidemark.llm.storage import stored
from tidemark.llm.token_counts import RULES, allocate, section_token_counts


def odd_texts(n: int) -> list[str]:
    """Made-up texts full of white space, marks and characters that tokenizers treat specially."""
    rng = random.Random(4)
    signs = [*"  \n\t\rabth'sx1²é日😀▁\x00\x1c\x85\xa0 -", "<|endoftext|>", " the", "ing"]
    return ["", " ", "\n", "▁", *("".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(n))]


@pytest.fixture(scope="module")
def bpe() -> str:
    return tokenizer_file(BYTE_BPE).decode()


def test_pieces_encode_like_the_whole_text(bpe):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))
    encoder = ChunkEncoder(bpe)
    signed = ["It's word, it's. (ab) 'll we'll, x-'s <|endoftext|>, a<|endoftext|>. <|endof text|> end.<|"]
    for text in odd_texts(5000) + [r[1] or "" for r in documents()] + signed:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == want, text[:80]
        assert encoder.token_bytes[want].sum() == len(text.encode())


def test_words_are_encoded_once_whatever_marks_follow(bpe):
    encoder, seen = ChunkEncoder(bpe), []
    codes = encoder._codes
    encoder._codes = lambda texts: seen.extend(texts) or codes(texts)
    text = " ".join(f"{word}{mark}" for word in ("understanding", "Größe", "élan") for mark in ",.;:!?*#")
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == want
    assert sum(map(len, seen)) < len(text) / 3


def test_words_are_encoded_once_whatever_stands_before_them(bpe):
    encoder, seen = ChunkEncoder(bpe), []
    codes = encoder._codes
    encoder._codes = lambda texts: seen.extend(texts) or codes(texts)
    marks = ("(", "“", "1", "-", "a.\n", "#", "/", "¿")
    text = " ".join(f"{mark}{word}" for word in ("understanding", "Größe", "понимание") for mark in marks)
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == want
    assert sum(map(len, seen)) < len(text) / 3


def test_texts_of_any_script_are_cut_like_the_tokenizer_does(bpe):
    rng = random.Random(7)
    signs = [*"   \n\t''stmdrevlSTa2!.\u2003\u3000²½ⅷ\u0308’中日👀\u200d", "'s", "'ll", "'re", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(20_000)] + ["x'", "x'r", "'", "s"]
    encoder = ChunkEncoder(bpe)
    want = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for text, ids, whole in zip(texts, encoder.encode(texts), want, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.ids, repr(text)


def test_a_tokenizer_that_cuts_in_another_way_is_followed(bpe):
    changed = json.loads(bpe)
    changed["pre_tokenizer"]["add_prefix_space"] = True
    encoder = ChunkEncoder(json.dumps(changed))
    want = encoder.tokenizer.encode("one, two", add_special_tokens=False).ids
    assert np.frombuffer(encoder.ids("one, two"), "<u4").tolist() == want
    assert want != Tokenizer.from_str(bpe).encode("one, two", add_special_tokens=False).ids


def test_a_new_text_does_not_cost_a_walk_through_all_remembered_words(bpe):
    class Remembered(dict):
        def __iter__(self):
            raise AssertionError("all remembered words were walked through")

    encoder = ChunkEncoder(bpe)
    encoder.codes, encoder.endings = Remembered(), Remembered()
    for text in ("one, two three.", "two, four (five) three."):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == want


def test_tokens_across_boundaries_follow_the_rule():
    sizes, ends = np.array([2, 4, 1, 3]), np.array([3, 7, 10])
    assert allocate(sizes, ends, "first").tolist() == [2, 1, 1]
    assert allocate(sizes, ends, "last").tolist() == [1, 2, 1]
    assert allocate(sizes, ends, "shared").tolist() == pytest.approx([1.25, 1.75, 1])


@pytest.mark.parametrize("rule", RULES)
def test_section_counts_add_up(spark, bpe, rule):
    docs = spark.createDataFrame(documents(), DOCUMENTS).dropDuplicates(["doc_id"])
    got = {r.doc_id: r for r in section_token_counts(docs, bpe, rule).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("tokens"), F.sum("n_bytes").alias("bytes"), F.count("*").alias("lines")).collect()}
    encoder = ChunkEncoder(bpe)
    for r in docs.collect():
        text = r.text or ""
        assert got[r.doc_id].tokens == pytest.approx(len(encoder.ids(text)) // 4)
        assert got[r.doc_id].bytes == len(text.encode())
        assert got[r.doc_id].lines == max(1, len(text.split("\n")) - text.endswith("\n"))


def test_token_files_round_trip(spark, bpe, monkeypatch, scratch):
    monkeypatch.setattr(token_files, "FILE_ROWS", 9)
    rows = documents() + [(None, "without id", "en", "a", 1, "x")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    manifest = token_files.write_token_files(docs, bpe, 2, scratch)
    got = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    encoder, start = ChunkEncoder(bpe), 0
    assert manifest.count() > 3 and len(got) == len(rows)
    for row, want in zip(got, ordered, strict=True):
        ids = encoder.ids(want[1] or "") + (2).to_bytes(4, "little")
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (want[0], start, len(ids) // 4, ids)
        start += row.n_tokens


def test_long_texts_reach_the_writing_tasks_in_small_batches(spark, bpe, monkeypatch, scratch):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    docs = spark.range(12, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))
    found = []

    def store(df, label):
        found.extend(r["size"] for r in docs.mapInPandas(sizes, "size long").collect())
        return stored(df, label)

    monkeypatch.setattr(token_files, "stored", store)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert token_files.write_token_files(docs, bpe, 2, scratch).agg(F.sum("n_docs")).first()[0] == 12
    assert sum(found) == 12_000_000 and max(found) <= 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_only_wanted_documents_are_read_and_damage_is_noticed(scratch):
    path = f"{scratch}/a.zst"
    writer = token_files.TokenFileWriter(path, wide=False)
    for i in range(5):
        writer.add(i * 10, np.arange(i * 300 + 1))
    writer.close()
    assert [(i, d, len(ids)) for i, d, ids in token_files.read_documents(path, {20, 40, 7})] == [
        (2, 20, 601), (4, 40, 1201)]
    with open(path, "r+b") as file:
        file.seek(12)
        file.write(b"\xff\xff\xff")
    with pytest.raises(Exception):
        list(token_files.read_documents(path))
    assert len(list(token_files.read_documents(path, {40}))) == 1


def test_without_dropout_tokens_are_the_models_own():
    model = tokenizer_file(PIECE_MODEL)
    coder, own = MergeDropout(model, 0.0, 1), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = odd_texts(2000) + [r[1] or "" for r in documents()]
    for text, ids in zip(texts, coder.encode_group(texts, ["a"] * len(texts)), strict=True):
        assert coder.decode(ids) == text
        if "▁" not in text and "\x00" not in text:
            assert ids.tolist() == own.encode(text), text[:80]


def test_dropout_varies_by_seed_and_document_and_decodes():
    model, text = tokenizer_file(PIECE_MODEL), " ".join(["international understanding"] * 30)
    one, two = MergeDropout(model, 0.2, 1), MergeDropout(model, 0.2, 2)
    a, b = one.encode_group([text, text], ["a", "b"])
    again, = one.encode_group([text], ["a"])
    other, = two.encode_group([text], ["a"])
    assert a.tolist() == again.tolist()
    assert len({tuple(a), tuple(b), tuple(other)}) == 3
    assert {one.decode(a), one.decode(b), two.decode(other)} == {text}
    assert all(len(one.decode(ids)) == len(t) for t, ids in zip(
        odd_texts(500), one.encode_group(odd_texts(500), ["x"] * 504), strict=True))


def test_each_occurrence_of_a_word_has_its_own_draws():
    coder = MergeDropout(tokenizer_file(PIECE_MODEL), 0.2, 1)
    ids, = coder.encode_group([" ".join(["international"] * 200)], ["a"])
    pieces = " ".join(coder.sp.id_to_piece(ids.tolist())).split("▁")[1:]
    assert len(pieces) == 200 and len({p.strip() for p in pieces}) > 5


def test_copies_in_the_mix_get_tokens_of_their_own(spark):
    docs = spark.createDataFrame(documents(), DOCUMENTS).dropDuplicates(["doc_id"]).filter("n_chars > 100")
    mix = stored(corpus_pipeline.source_mix(spark, docs, ""))
    tokens = corpus_pipeline.tokenize(spark, mix, "").groupBy("doc_id").agg(
        F.count("*").alias("copies"), F.count_distinct("tokens").alias("ways")).collect()
    assert max(r.copies for r in tokens) == 2
    assert all(r.ways == r.copies for r in tokens)


def test_mixed_documents_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame(documents(), DOCUMENTS).filter("n_chars > 100").withColumns(
        {name: F.lit(name) for name in ("copy", "copies", "taken", "virtual_finish", "target", "weight", "doc")})
    mix = corpus_pipeline.source_mix(spark, docs, "")
    assert mix.columns == [*docs.columns, "__copy"]
    assert mix.count() > 0 and mix.drop("__copy").exceptAll(docs.unionAll(docs)).count() == 0


def test_every_document_is_encoded_lossless(spark):
    docs = spark.createDataFrame(documents(), DOCUMENTS)
    got = encode_with_dropout(docs, tokenizer_file(PIECE_MODEL), 0.1)
    assert got.count() == docs.count() and got.filter("not lossless").count() == 0
    assert encode_with_dropout(docs.limit(0), tokenizer_file(PIECE_MODEL)).count() == 0
