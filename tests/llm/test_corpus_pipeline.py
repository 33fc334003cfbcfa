"""Stages of the corpus pipeline on small documents made up for the test."""

import corpus_pipeline


def test_rows_with_missing_or_repeated_ids(spark, tmp_path):
    texts = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (8, texts[3]), (8, texts[4]), (9, texts[0]), (8, "short")]
    docs = spark.createDataFrame([(key, "en", text) for key, text in rows], "doc_id long, lang string, text string")
    spark.createDataFrame([(8, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    good = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, good.select("doc_id", "text").collect()))) == sorted(map(str, rows[:-1]))
    kept = corpus_pipeline.distinct_documents(spark, good, str(tmp_path)).collect()
    assert sorted((row.text, row.doc_id) for row in kept) == sorted(zip(texts, [9, None, 7, 8, 8]))
