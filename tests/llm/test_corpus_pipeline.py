import corpus_pipeline
from gridsurge.llm.jaccard_join import similarity_components


def test_stages_on_planted_documents(spark, tmp_path):
    # Made-up corpus: toxic, copied, contaminated and clean documents, some rows odd.
    plain = lambda seed, n=60: " ".join(f"w{seed}x{i}" for i in range(n))
    passage = plain(900, 30)
    docs = [(i, plain(i), "en", f"s{i}", 1) for i in range(60)]
    docs += [(100 + i, f"{plain(100 + i)} you idiot moron", "en", None, 2) for i in range(40)]
    docs += [(200, plain(5) + " end", "en", "s", 3), (201, plain(5), None, "s", 3), (202, f"{plain(202)} {passage}", "en", "s", 4)]
    docs += [(203, None, None, None, None), (204, "", "en", "s", 5), (205, plain(205, 9000), "en", "s", 6)]
    columns = "doc_id long, text string, lang string, source string, score int"
    spark.createDataFrame(docs, columns).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in range(0, 140) if i % 2 and i != 139 and (i < 60 or i >= 100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, kept, str(tmp_path))
        assert after.dtypes == kept.dtypes
        ids = {r["doc_id"] for r in after.select("doc_id").collect()}
        gone.append({r["doc_id"] for r in kept.select("doc_id").collect()} - ids)
        kept = after.checkpoint()
    assert gone == [set(range(100, 140)), {200, 201}, {202}]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in kept.collect()}


def test_stages_on_stored_documents(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:3]:
            before, docs = docs, stage(spark, docs, folder).checkpoint()
            assert 0.7 * before.count() < docs.count() <= before.count()
        assert similarity_components(docs).where("component_id <> doc_id").count() == 0
        assert corpus_pipeline.pack(spark, docs, folder).select("doc_id").distinct().count() == docs.count()
        assert all(stage(spark, docs.limit(0), folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
