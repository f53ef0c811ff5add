"""The corpus pipeline end to end on small made-up tables."""

import corpus_pipeline


def test_stages(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    text = " ".join(f"word{i}" for i in range(40))
    # Made-up rows: a copy, a secret that is none, empty and missing texts, and plain rows.
    rows = [(1, text, "en", "a", len(text)), (2, text, "en", "b", len(text)), (3, "", "en", "a", 0),
            (4, None, None, None, None), (5, "my password=abcdefgh12 is this", "en", "b", 30)]
    rows += [(i, " ".join(f"w{i * j}" for j in range(1, 30)), "fr", "b", None) for i in range(100, 140)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 0, 1) for i in range(100, 120)], "doc_id long, toxic int, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    ids = {r.doc_id: r.text for r in docs.collect()}
    assert 2 not in ids and ids.get(5, "[secret]").count("[secret]") == 1
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in tokens.collect()} == set(ids)
