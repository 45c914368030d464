"""Stages of the corpus pipeline on rows that share ids or texts; all texts are made up."""

import corpus_pipeline
from wardflow.llm import decontamination, embedding_join, personal_data, sharding

PROSE = "the quick brown fox jumps over the lazy dog while nobody at the old farm looks up from the morning paper"


def test_near_copies_go_by_row_not_by_id(spark):
    other = "an entirely different text about ships and harbours that shares its number with a copy of something else"
    rows = [(1, PROSE, "a"), (1, PROSE, "b"), (2, PROSE, "c"), (2, other, "d"), (None, "", "e"), (None, None, "f"), (5, "one more text of its own", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r["text"] or "") for r in got) == sorted(["", PROSE, other, "one more text of its own"])
    assert [r["doc_id"] for r in got if r["text"] == PROSE] == [1]


def test_short_items_are_told_apart(spark):
    items = spark.createDataFrame([("a", "Yes"), ("b", PROSE), ("c", None)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "yes, of course"), (2, f"He read: {PROSE}. Yes.")], "doc_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_passages(docs, items).collect()] == [(2, "b")]
    assert [r["doc_id"] for r in decontamination.without_benchmark(docs, items).collect()] == [1]
    assert sorted(r["item_id"] for r in decontamination.short_items(items).collect()) == ["a", "c"]


def test_words_that_only_begin_like_a_cue():
    for text in ("the tokenizer3000 model", "secretary-2019", "The account 2019-2020 shows", "account no 2021-03-04", "passwordless1234"):
        assert personal_data.redact(text) == text
    assert personal_data.redact("account number 12345678, Token: 'ab12cd34'") == "account number [ACCOUNT], Token: '[ACCOUNT]'"
    assert personal_data.redact("account" + " " * 200_000 + "!") == "account" + " " * 200_000 + "!"


def test_a_thousand_shards(spark):
    docs = spark.range(20_500).selectExpr("id AS doc_id", "string(id) AS text")
    sizes = [r["count"] for r in sharding.shard_rows(docs, 1000).groupBy("shard").count().collect()]
    assert (len(sizes), min(sizes), max(sizes)) == (1000, 20, 21)


def test_vectors_without_an_id_link_with_nothing(spark):
    table = spark.createDataFrame([(1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.0]), (None, 0, [1.0, 0.0])], "vec_id long, label int, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_join.near_vectors(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), None: (0, None)}
