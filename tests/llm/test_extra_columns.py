"""The corpus pipeline leaves columns alone that it doesn't know, whatever their names."""

import corpus_pipeline

from .rows import texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, blob string, kept string, _words string, doc string"


def test_columns_with_the_names_of_helpers_keep_their_values(spark, tmp_path):
    # The key in each text is made up for the test.
    rows = [(i, f"{text} password = Sup3rSecretValue{i}", "en", "ab"[i % 2], len(text), f"b{i}", f"k{i}", f"w{i}", f"d{i}")
            for i, text in enumerate(texts(40))]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns, name
        for r in got.collect():
            assert (r.blob, r.kept, r._words, r.doc) == tuple(f"{c}{r.doc_id}" for c in "bkwd"), name
    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path)).collect()
    assert len(masked) == 40 and not any("Sup3r" in r.text for r in masked)
