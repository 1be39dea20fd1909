"""The stages that clean a corpus."""

import corpus_pipeline


def test_long_texts_reach_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(5000, numPartitions=1).selectExpr("id doc_id", "concat('text ', id) text")
    try:
        for _, stage in corpus_pipeline.STAGES[2:4]:
            spark.conf.set(setting, 10_000)
            cleaned = stage(spark, texts, "")
            sizes = cleaned.mapInArrow(lambda batches: batches, cleaned.schema).mapInPandas(
                lambda batches: (batch.iloc[:1].assign(n=len(batch))[["n"]] for batch in batches), "n long")
            assert max(r.n for r in sizes.collect()) <= corpus_pipeline.BATCH_TEXTS
            assert cleaned.count() == 5000
    finally:
        spark.conf.set(setting, before)
