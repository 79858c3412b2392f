"""The pipeline on made-up documents with copies, a secret and a text without letters."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tidewater.llm.storage import stored


def test_each_stage_does_its_part(spark, tokenizer_dir, scratch_dir):
    prose = "the cat sat on the mat and looked at the dog in the garden by the house near the river "
    rows = [(1, prose * 3, "en"), (2, prose * 3, "en"), (3, prose * 3 + "today", None), (4, "123 456 ...", None), (5, None, "en"),
            (6, 'a very different text, with token = "0123456789abcdef0123" inside of it', "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "length(text) AS n_chars")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{scratch_dir}/{name}")
        before, docs = docs.columns, spark.read.parquet(f"{scratch_dir}/{name}")
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").distinct().collect()))
        assert name == "packing" or docs.columns == before
        if name == "secrets":
            row = docs.where("doc_id = 6").first()
            assert row.text == 'a very different text, with [secret]" inside of it' and row.n_chars == len(row.text)
    assert docs.where("size(token_ids) = length").count() == docs.count() > 0
    assert ids == [[1, 2, 3, 6], [2, 3, 6], [2, 6], [2, 6], [2, 6]]


def test_languages_without_labels_or_common_sequences_stay(spark):
    # Made-up texts; hardly any three characters of the second language come twice.
    pick = random.Random(5)
    rows = [(i, "the cat sat on the mat and looked at the dog " * 3, "en") for i in range(20)]
    rows += [(100 + i, "".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(900)), "zh") for i in range(50)]
    docs = spark.createDataFrame([*rows, (999, "12 ...", None)], "doc_id long, text string, lang string")
    for given in (docs, docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang")):
        kept = corpus_pipeline.keep_known_languages(spark, given, "").collect()
        assert sorted(r.doc_id for r in kept) == [r[0] for r in rows]


def test_a_stopped_run_goes_on_from_its_last_finished_stage(spark, monkeypatch, scratch_dir, tokenizer_dir):
    # Made-up texts. The third stage fails once.
    docs = spark.createDataFrame([(1, "one text " * 9, "en"), (2, "one text " * 9, "en"), (3, "and another " * 9, "en")],
                                 "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    calls = []

    def watched(name, stage):
        def call(*args):
            calls.append(name)
            if calls == ["language", "exact_copies", "near_copies"]:
                raise RuntimeError("lost")
            return stage(*args)
        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, scratch_dir, f"{scratch_dir}/run")
    packed = corpus_pipeline.run(spark, scratch_dir, f"{scratch_dir}/run")
    assert sorted(r.doc_id for r in packed.collect()) == [2, 3]
    assert calls == ["language", "exact_copies", "near_copies", "near_copies", "secrets", "packing"]


def test_odd_tables_pass_every_stage(spark, odd_docs, no_docs, tokenizer_dir, scratch_dir):
    # Null and repeated ids, a long text, and a column named like one that stages add.
    for number, docs in enumerate([odd_docs, no_docs]):
        docs = docs.selectExpr("*", "CAST(NULL AS string) AS lang", "length(text) AS n_chars")
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, docs, "").write.parquet(f"{scratch_dir}/{number}/{name}")
            docs = spark.read.parquet(f"{scratch_dir}/{number}/{name}")
        assert {r.doc_id for r in docs.collect()} == ({2, 5, 7, 9, None} if number == 0 else set())


def test_long_texts_go_to_python_few_at_a_time(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    texts = spark.range(60, numPartitions=1).selectExpr("repeat('long text ', 50000) AS text")
    found = [r.n for r in stored(texts.mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(found) > 30_000_000 and max(found) < 10_000_000
    assert spark.conf.get(name, None) == before
