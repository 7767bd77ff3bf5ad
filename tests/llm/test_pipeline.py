import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_keep_clean_documents(spark, tmp_path):
    item = " ".join(f"exam{k}" for k in range(12))
    texts = ["the quick brown fox jumps over the lazy dog near the river bank today", "12345", None, "",
             "plain words about nothing much but long enough to be a document", f"look: {item} end", "my token = 'abcdef123456' is made up for this test"]
    rows = [(k, t, "en" if k % 2 else None, "s", len(t or "")) for k, t in enumerate(texts)] + [(50, texts[0], "en", "s", 1), (None, "no number but words", None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {0, 4, 6, None}
    assert all(r.round_trip and r.lang == "en" for r in got.values())


def test_stages_take_empty_tables(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = [" ".join(f"{word}{k}" for k in range(40)) for word in ("sea", "hill", "road", "lamp")]
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (3, texts[0]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (9, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=lambda r: texts.index(r[1])) == [(3, texts[0]), (7, texts[1]), (None, texts[2]), (9, texts[3])]


def test_columns_named_like_results_survive(spark, tmp_path):
    spark.createDataFrame([("1", "a b c")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["doc_id", "text", "lang", "score", "lang_pred", "n_words", "hits", "items", "contaminated", "_label"]
    docs = spark.createDataFrame([(1, "plain words about nothing", "en", *"stuvwxy")], ", ".join(f"{n} {'bigint' if n == 'doc_id' else 'string'}" for n in names))
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.drop_benchmark_leaks):
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == names and [tuple(r) for r in found.collect()] == [tuple(r) for r in docs.collect()]
