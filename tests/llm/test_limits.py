"""Sizes past which a short form would fail, and tables without rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tidelog.llm import language, mixing, passages
from tidelog.llm.batches import sampled
from tidelog.llm.wordcache import MAX_LETTERS, WordCache


def test_more_languages_than_bits_in_a_word(spark):
    rng = random.Random(8)
    # Made-up languages, each with letters of its own.
    text = lambda k: "".join(chr(0x4E00 + 100 * k + rng.randrange(3)) for _ in range(200))
    rows = [(f"l{k:03}", text(k)) for k in range(130) for _ in range(2)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    filters = language.fit_language_filters(docs)
    assert len(filters.languages) == 130
    asked = spark.createDataFrame([(f"l{k:03}", text(k)) for k in range(130)], "lang string, text string")
    assert language.detect_language(asked, filters).where("lang <> lang_pred").count() == 0


def test_small_shares_of_a_sample(spark):
    rows = spark.range(1 << 20)
    share = lambda s: rows.where(sampled(F.col("id"), s)).count() / rows.count()
    assert share(1.0) == 1 and share(0.0) == 0
    assert 0 < share(1e-5) < 1e-4 and abs(share(0.25) - 0.25) < 0.01


def test_corpus_without_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_mix_without_labels_has_every_document_once(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, domain string")
    mixed = mixing.mix(docs, mixing.fit_domains(docs, labels), {"good": 1.0})
    assert [r.copies for r in mixed.collect()] == [1, 1, 1]


def test_long_text_of_one_character(spark):
    n = 3_000_000
    docs = spark.createDataFrame([(1, "-" * n), (2, "kept " * 20)], "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, len(r.kept), len(r.removed)) for r in passages.remove_repeats(docs).collect()}
    assert found == {1: (n, 0, 1), 2: (100, 100, 0)}


def test_word_cache_keeps_short_words_only():
    asked = []
    cache = WordCache(lambda word: asked.append(word) or len(word), limit=2)
    long = "x" * (MAX_LETTERS + 1)
    assert list(cache.values_of(["a", long, "a", long])) == [1, len(long)] * 2
    assert asked == ["a", long, long] and list(cache) == ["a"]
