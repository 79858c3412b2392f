"""Token ids, packing, fingerprints, languages and web archives."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import LONG, ODD_ROWS
from tidewater.llm.fingerprints import compared_fingerprints, fingerprint, likeness
from tidewater.llm.languages import document_languages, language_of, learn_languages
from tidewater.llm.packing import (
    END_OF_TEXT, WordIds, best_fit_decreasing, ids_checksum, pack, pack_documents, token_ids as word_token_ids)
from tidewater.llm.token_ids import WORD, decoded, token_ids
from tidewater.llm.web_archives import DamagedArchive, _gzip, read_archives, read_records, warc_record, write_archives


def test_token_ids_equal_those_of_whole_texts(spark, odd_docs, no_docs, ranks):
    import tiktoken

    encoding = tiktoken.Encoding("test", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
    encoded = token_ids(odd_docs, ranks)
    rows = encoded.select("doc_id", "token_ids", decoded(spark, F.col("token_ids"), ranks).alias("back")).collect()
    want = sorted((str(i), encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in ODD_ROWS)
    assert sorted((str(r.doc_id), list(r.token_ids), bytes(r.back)) for r in rows) == want
    assert token_ids(no_docs, ranks).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("blocks_")]


def test_word_pieces_tokenize_like_whole_texts(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordIds(file.read())
    pick = random.Random(2)
    texts = ["".join(pick.choices("aB'.,1 \n\t́éİß“　Σ😀$st", k=pick.randint(0, 14))) for _ in range(3000)]
    want = [e.ids for e in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in word_token_ids(texts, words)] == want


def test_new_words_are_encoded_many_at_a_time(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordIds(file.read())
    tokenizer, sent = words.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    words.tokenizer = Counted()
    letters = [chr(97 + i % 26) + chr(97 + i // 26) + "word" for i in range(600)]
    texts = [" ".join(letters), "stra\u00dfe \u0130stanbul e\u0301t\u00e9 it's 12 </w> " + letters[0], ""]
    want = [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in word_token_ids(texts, words)] == want
    assert len(sent) < 150


def test_best_fit_uses_the_tightest_window():
    numbers, offsets = best_fit_decreasing(np.array([6, 5, 4, 3, 10, 2]), 10)
    assert numbers.tolist() == [1, 2, 1, 2, 0, 2] and offsets.tolist() == [0, 0, 6, 5, 0, 8]


def test_packed_pieces_cover_every_document(spark, odd_docs, no_docs, tokenizer_dir):
    rows = pack_documents(odd_docs, tokenizer_dir).toPandas()
    assert (rows.drop_duplicates(["doc_id", "doc_tokens"]).doc_tokens >= 1).all()
    assert rows.length.sum() == rows[rows.start == 0].doc_tokens.sum() and rows.length.max() == 2048
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert len(rows[rows.start == 0]) == len(ODD_ROWS) and pack_documents(no_docs, tokenizer_dir).count() == 0
    many = spark.range(3000).selectExpr("id", "1 + id % 97 AS length")
    assert pack(many, window=128, pieces_per_group=500).groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 128").count() == 0


def test_packed_sequences_hold_the_token_ids(spark, odd_docs, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordIds(file.read())
    rows = pack_documents(odd_docs, tokenizer_dir).orderBy("doc_id", "start").collect()
    assert all(len(r.token_ids) == r.length and ids_checksum(np.array(r.token_ids)) == r.ids_crc32 for r in rows)
    want = words.tokenizer.encode(LONG, add_special_tokens=False).ids + [END_OF_TEXT]
    assert sum((r.token_ids for r in rows if r.doc_id == 5), []) == want


def test_fingerprints_follow_edits_and_order(spark):
    pick = random.Random(4)
    words = [f"w{pick.randrange(10**6)}" for _ in range(400)]
    near, moved = list(words), words[200:] + words[:200]
    near[10] = "changed"
    pick.shuffle(shuffled := list(words))
    texts = {"same": words, "near": near, "moved": moved, "shuffled": shuffled, "repeated": words * 2}
    rows = [(name, " ".join(words), " ".join(other)) for name, other in texts.items()]
    rows += [("empty", "", None), ("half_empty", "", "a"), ("spaces", "a b", " a  b"), ("repeats", "a a a a a", "a a a")]
    got = {r.name: r.near for r in spark.createDataFrame(rows, "name string, a string, b string").select(
        "name", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()}
    assert got["same"] == got["empty"] == got["spaces"] == 1 and got["half_empty"] == 0
    assert got["near"] > 0.85 > got["moved"] > got["shuffled"] and got["repeats"] < 1
    assert spark.createDataFrame([(LONG,)], "t string").select(F.length(fingerprint(F.col("t")))).first()[0] == 256


def test_fingerprints_beside_others_keep_odd_rows(odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "reverse(text) AS revised", "IF(doc_id = 7, 9, 7) AS other_id")
    found = compared_fingerprints(docs, carry=("row_key",)).collect()
    assert sorted(r.row_key for r in found if r.row_key) == sorted(r[3] for r in ODD_ROWS if r[3])
    assert len(found) == len(ODD_ROWS) and all(r.near_other is not None for r in found)
    assert all(r.near_revised == 1 for r in found if r.doc_id in (3, 4, 8))
    assert compared_fingerprints(no_docs.selectExpr("*", "text AS revised", "doc_id AS other_id")).count() == 0


def test_languages_of_held_out_documents(spark, small_dir):
    from tidewater.sources.tables import read_table

    rows = document_languages(spark, small_dir).join(read_table(spark, small_dir, "documents", "doc_id", "lang"), "doc_id")
    held = rows.where("held_out AND lang IS NOT NULL").toPandas()
    assert len(held) > 20 and (held.lang == held.lang_pred).mean() > 0.97


def test_language_of_odd_rows(spark, odd_docs, no_docs):
    filters = learn_languages(spark.createDataFrame([("en", "the same text"), ("fr", "le texte même"), (None, "x")], "lang string, text string"))
    rows = odd_docs.select("text", language_of(spark, F.col("text"), filters).alias("l")).collect()
    assert all((r.l.lang == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.l.score <= 1 for r in rows)
    nothing = learn_languages(no_docs.selectExpr("kept AS lang", "text"))
    assert nothing.identify("any text") == ("und", 0.0)


def test_archives_give_back_every_page(spark, scratch_dir):
    page = "<p>" + "é" * 200
    rows = [(3, "http://a/ b\r\nX: y", page), (1, None, page), (2, "u", page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", page)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/warc")
    got = {r.record_id: r for r in read_archives(spark, f"{scratch_dir}/warc", with_payload=True).collect()}
    assert len(got) == len(rows)
    kinds = {i: (got[f"<urn:page:{i}>"].record_type, got[f"<urn:page:{i}>"].refers_to) for i in range(1, 7)}
    assert kinds == {1: ("response", None), 2: ("revisit", "<urn:page:1>"), 3: ("revisit", "<urn:page:1>"),
                     4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert all(r.payload_bytes == 403 and r.payload_digest == hashlib.sha256(page.encode()).hexdigest()
               for r in got.values() if r.record_id in ("<urn:page:1>", "<urn:page:2>", "<urn:page:3>"))
    assert bytes(got["<urn:page:1>"].payload).decode() == page and got["<urn:page:1>"].verified


def test_damaged_archives_are_noticed():
    record = warc_record("1", "u", b"payload" * 50, "0" * 64, None, "2026-01-01T00:00:00Z")
    assert [r["verified"] for r in read_records(_gzip(record) * 2)] == [False, False]
    with pytest.raises(DamagedArchive):
        list(read_records(_gzip(record)[:-20]))
    with pytest.raises(DamagedArchive):
        list(read_records(_gzip(record[:-9])))
