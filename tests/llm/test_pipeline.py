import pytest

import corpus_pipeline

WORDS = "one two three four five six seven eight nine ten eleven twelve"


def test_stages_keep_what_they_should(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in kept}
    assert len(ids) == len(kept) and all(r.token_ids for r in kept)
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert not any(i in texts[d] for d in ids for i in items)
    assert len({texts[d] for d in ids}) == len(ids)
    good = docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id").count()
    assert len(ids) > 0.6 * docs.count() and good


def test_stages_return_the_columns_of_documents(spark, data_root):
    odd = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, odd, f"{data_root}/odd")
        assert after.columns == odd.columns and after.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, odd, "").count() == odd.count()


def test_one_row_of_each_group_stays(spark, scratch):
    rows = [(1, WORDS), (1, WORDS), (1, "quite another text that shares only the id"), (None, WORDS), (None, "a text without any id at all"),
            (None, "a text without any id at all"), (7, None), (None, ""), (8, WORDS + " more")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, row int")
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted((r.text or "")[:12] for r in kept.collect())
    assert texts == ["", "", "a text witho", "one two thre", "quite anothe"]


def test_stages_take_odd_tables(spark, data_root, scratch):
    docs = spark.createDataFrame([(1, WORDS, "x", "y"), (1, WORDS, "x", "y"), (None, None, None, None)],
                                 "doc_id long, text string, quality string, document string")
    docs.write.parquet(f"{scratch}/docs")
    docs.limit(0).write.parquet(f"{scratch}/empty")
    for name in ("docs", "empty"):
        table = spark.read.parquet(f"{scratch}/{name}")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, table, f"{data_root}/odd")
            assert after.columns == docs.columns and after.count() <= table.count()


def test_a_run_resumes_after_its_last_stage(spark, data_root, scratch, monkeypatch):
    def keep(spark, docs, folder):
        return docs.where("doc_id % 2 = 0")

    def fail(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", keep), ("second", fail)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, f"{data_root}/sf0.001", scratch)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", fail), ("second", keep)])
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001", scratch).count() > 0
