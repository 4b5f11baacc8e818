"""The corpus pipeline from documents to tokens."""

import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_the_columns(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0 and sizes[4] == sizes[5] > 0
    assert docs.filter("round_trip").count() == sizes[5]
    assert corpus_pipeline.run(spark, tables).count() == sizes[5]
