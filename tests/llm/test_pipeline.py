"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import corpus_pipeline


def test_rows_are_dropped_one_by_one(spark, tmp_path):
    """Made up: texts of numbered words, some without an id and some under the same one."""
    good, other, taken, late = (" ".join(f"{c}word{i}" for i in range(40)) for c in "abcd")
    rows = [(None, "too short"), (None, good), (1, good), (1, good), (2, other), (2, "short too"), (3, taken), (None, taken),
            (3, late), (None, late + " end"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    spark.createDataFrame([(1, 1)], "doc_id long, quality long").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, taken)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(1, good), (2, other), (3, late)]
