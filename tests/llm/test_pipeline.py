"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline


def test_texts_without_any_label_are_kept(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, "12 .!", None), (4, None, None), (5, "", None), (6, None, "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_near_duplicates_are_dropped_by_row(spark, tmp_path):
    # Made up: two rows share an id, one of them a copy of another document; two equal rows; copies without an id.
    texts = {i: " ".join(f"{word}{i}" for word in "one two three four five six seven".split()) for i in range(5)}
    rows = [(1, texts[1]), (8, texts[1]), (8, texts[2]), (7, texts[3]), (7, texts[3]), (None, texts[4]), (None, texts[4]), (9, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert sorted(r["text"] or "" for r in kept.collect()) == ["", *sorted(texts[i] for i in (1, 2, 3, 4))]


def test_only_possible_near_duplicates_are_shuffled(spark, tmp_path):
    # Made up: two copies among a hundred texts.
    rows = [(i, " ".join(f"{word}{max(i, 1)}" for word in "one two three four five six seven".split())) for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "")
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert kept.count() == 99
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    anti = plan[plan.index("Join LeftAnti") :]
    assert "_bits" in anti


def test_all_stages_run_on_whole_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, small_dir)
    assert set(documents.columns) <= set(mixed.columns)
    assert mixed.join(documents, "doc_id", "left_anti").count() == 0
    assert mixed.where("text is null or text = ''").count() == 0
    assert mixed.select("source").distinct().count() == documents.select("source").distinct().count()
