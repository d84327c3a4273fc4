import corpus_pipeline


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = {r.doc_id for r in labels.where("quality = 1 and toxic = 0").collect()}
    bad = {r.doc_id for r in labels.where("quality = 0").collect()}
    kept = corpus_pipeline.identify_languages(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len(good & ids) > 0.99 * len(good)
    judged = corpus_pipeline.judge_quality(spark, kept, folder)
    ids = {r.doc_id for r in judged.select("doc_id").collect()}
    assert len(good & ids) > 0.98 * len(good) and len(bad - ids) > 0.6 * len(bad)
    assert judged.columns == docs.columns


def test_run(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()


def test_null_and_repeated_ids(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = spark.createDataFrame([(None, "12 %", None, None, 4), (None, "the words of a text", None, None, 19), (-1, "12 %", None, None, 4),
                                 (-1, "the words of a text", None, None, 19)], docs.schema)
    kept = corpus_pipeline.identify_languages(spark, docs.union(odd), data_root)
    assert kept.where("doc_id is null or doc_id = -1").count() == 0


def test_stages_on_an_empty_table(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tiny).count() == 0


def test_copies_and_passages(spark, tiny):
    passage = " ".join(f"p{i}" for i in range(40))
    body = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(3)]
    rows = [(1, body[0]), (2, body[0]), (3, f"{body[1]} {passage}"), (4, f"{body[2]} {passage}")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    single = corpus_pipeline.drop_near_copies(spark, docs, tiny)
    assert {r.doc_id for r in single.collect()} == {1, 3, 4}
    left = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, single, tiny).collect()}
    assert left == {1: body[0], 3: f"{body[1]} {passage}", 4: body[2]}
    packed = corpus_pipeline.pack_sequences(spark, docs, tiny)
    assert {r.doc_id for r in packed.collect()} == {1, 2, 3, 4}
