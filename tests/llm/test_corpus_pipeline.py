"""Pipeline stages on rows whose ids repeat or are missing, made up for the test."""

from __future__ import annotations

import corpus_pipeline
from slotscore.llm.language_id import identify_languages
from slotscore.llm.main_text import main_texts
from slotscore.llm.source_mixing import mix_sources, repeat_documents

SCHEMA = "doc_id long, text string, source string, text_key string"


def sentence(start: int, count: int = 40) -> str:
    return " ".join(f"word{i}" for i in range(start, start + count))


def test_one_document_of_each_group_stays(spark, tmp_path):
    rows = [
        (1, sentence(0), "a", "own"), (1, sentence(0), "a", "own"), (2, sentence(0), "a", "own"), (None, sentence(0), "a", "own"),
        (2, sentence(100), "a", "own"), (None, sentence(200), "b", "own"), (3, None, "b", "own"),
    ]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [rows[0], *rows[4:]]))


def test_only_rows_with_benchmark_passages_go(spark, tmp_path):
    spark.createDataFrame([(1, sentence(10, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, sentence(0), "a", "own"), (1, sentence(100), "a", "own"), (None, sentence(0), "a", "own"), (None, None, "a", "own")]
    kept = corpus_pipeline.drop_benchmark_passages(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [rows[1], rows[3]]))


def test_repeated_rows_are_not_multiplied_by_the_mix(spark):
    rows = [(i // 3, sentence(i // 3), "a", "own") for i in range(30)] + [(None, sentence(50), "a", "own")]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = repeat_documents(documents, mix_sources(documents, block_words=8))
    assert sorted(map(repr, map(tuple, mixed.collect()))) == sorted(map(repr, rows))


def test_whole_documents_meet_the_share_of_a_small_source(spark):
    rows = [(i, sentence(i, 1000), "a", "own") for i in range(200)] + [(i, sentence(i, 400), "b", "own") for i in range(200, 250)]
    rows += [(999, sentence(0, 400), "c", "own")] * 50
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = repeat_documents(documents, mix_sources(documents, weights=(225, 7.5, 7.5), shard_words=1000))
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts == {"a": 225, "b": 19, "c": 19}


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r["lang_pred"] for r in identify_languages(documents).collect()] == ["und"]
    assert identify_languages(documents.limit(0)).count() == 0
    pages = spark.createDataFrame([(1, "u", "<p>one</p><p>two"), (2, None, None)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_texts(pages).collect()} == {1: "one two", 2: ""}
    assert main_texts(pages.limit(0)).count() == 0
