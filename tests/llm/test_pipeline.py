import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[3] > 0.5 * sizes[0] and len(set(sizes)) == 4


def test_every_stage_takes_odd_tables(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    odd = spark.createDataFrame([(1, None, None, None, None), (1, None, None, None, None), (2, "", "en", None, 0), (3, "a b c", None, "s", 5)], docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, sf).count() >= 0
        assert stage(spark, docs.limit(0), sf).count() == 0
