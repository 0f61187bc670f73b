"""Text formats and corpus readers: exact round trips."""

import os

from pyspark.sql import functions as F

from lexicast import profiles
from lexicast.operators.ngrams import corpus_counts
from lexicast.sources import corpus as corpus_src
from lexicast.sources import tsv

GOLDEN = ["w1 w2 w3 w1 w2 w3", "w2 w2", "w1 w1 w3", "w1", "w3"]


def counts(spark):
    df = spark.createDataFrame([(t,) for t in GOLDEN], "text string")
    return corpus_counts(df, "text", profiles.permissive())


def test_count_lines_format_and_round_trip(spark, scratch):
    c = counts(spark)
    path = f"{scratch}/counts"
    tsv.write_lines(tsv.count_lines(c), path)
    text = sorted(line for f in sorted(os.listdir(path)) if f.startswith("part-")
                  for line in open(f"{path}/{f}", encoding="utf-8").read().splitlines())
    assert "\t13" in text and "w1 w2 w3\t2" in text and "w1\t5" in text and len(text) == 14
    back = tsv.read_counts_tsv(spark, path).drop("path")
    assert back.exceptAll(c).count() == 0 and c.exceptAll(back).count() == 0


def test_write_refuses_existing_folder(spark, scratch):
    import pytest

    path = f"{scratch}/counts"
    tsv.write_lines(tsv.count_lines(counts(spark)), path)
    with pytest.raises(Exception):
        tsv.write_lines(tsv.count_lines(counts(spark)), path)


def test_model_lines_print_like_java_floats(spark, scratch):
    df = spark.createDataFrame([("a", "a", "a", 0.99979997), ("a", "a", "b", 2.0001964e-4)],
                               "w1 string, w2 string, w3 string, p float")
    path = f"{scratch}/model"
    tsv.write_ordered_model(df, path)
    lines = [line for f in sorted(os.listdir(path)) if f.startswith("part-")
             for line in open(f"{path}/{f}", encoding="utf-8").read().splitlines()]
    assert lines == ["a a a\t0.99979997", "a a b\t2.0001964E-4"]
    back = tsv.read_model_tsv(spark, path).select("w1", "w2", "w3", "p")
    assert back.exceptAll(df).count() == 0


def test_malformed_lines_are_dropped(spark):
    # Made-up count lines, some deliberately malformed.
    lines = spark.createDataFrame([("c/part-r-00000", x) for x in
                                   ["\t7", "a b\t3", "a  b\t3", "a b c d\t1", "a\t", "a\t1x", "a\t2\r", " a\t1", "a b c\t4"]],
                                  "path string, line string")
    got = sorted((r.n, r.w1, r.w2, r.w3, r.cnt) for r in tsv.counts_from_lines(lines).collect())
    assert got == [(0, None, None, None, 7), (2, "a", "b", None, 3), (3, "a", "b", "c", 4)]


def test_model_scores_parse_strictly(spark):
    lines = spark.createDataFrame([("m/part-r-00000", x) for x in
                                   ["a b c\t0.5", "a b c\tInfinity", "a b c\t0,5", "a b c\t", "a b c\t2.0E-4",
                                    "a b c\tNaN", "a b\t0.5", "a b c\t0.5\t1"]],
                                  "path string, line string")
    got = [r.p for r in tsv.model_from_lines(lines).collect()]
    assert len(got) == 6
    assert got[0] == 0.5 and got[1] == float("inf") and got[2] is None and got[3] is None
    assert abs(got[4] - 2.0e-4) < 1e-9 and got[5] != got[5]


def test_text_corpus_offsets(spark, scratch):
    folder = f"{scratch}/text"
    os.makedirs(f"{folder}/shelf")
    content = ["first line", "", "tab\there  ", "אב no break", "last"]
    with open(f"{folder}/shelf/a.txt", "wb") as f:
        for line in content:
            f.write(line.encode("utf-8") + b"\n")
    got = sorted(tuple(r) for r in corpus_src.read_text_corpus(spark, folder).collect())
    offsets, pos = [], 0
    for line in content:
        offsets.append(pos)
        pos += len(line.encode("utf-8")) + 1
    assert got == sorted(("shelf/a.txt", o, line) for o, line in zip(offsets, content))


def test_text_corpus_offsets_across_splits(spark, scratch):
    folder = f"{scratch}/big"
    os.makedirs(folder)
    content = [("w%d " % i) * (i % 17) for i in range(20000)]
    with open(f"{folder}/b.txt", "wb") as f:
        for line in content:
            f.write(line.encode("utf-8") + b"\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 1
        got = {r.offset: r.line for r in corpus_src.read_text_corpus(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    pos, expected = 0, {}
    for line in content:
        expected[pos] = line
        pos += len(line.encode("utf-8")) + 1
    assert got == expected


def test_null_scores_survive_a_round_trip(spark, scratch):
    model = spark.createDataFrame([("a", "b", "c", None), ("a", "b", "d", float("inf")), ("a", "b", "e", 0.5)],
                                  "w1 string, w2 string, w3 string, p float")
    tsv.write_ordered_model(model, f"{scratch}/model")
    back = tsv.read_model_tsv(spark, f"{scratch}/model").drop("path")
    assert sorted(back.collect(), key=str) == sorted(model.collect(), key=str)


def test_feature_path_without_a_folder_has_no_side(spark):
    lines = spark.createDataFrame([("part-0", "a b c\t1 2 3 0 0 0"), ("x/numerators/part-0", "a b c\t1 2 3 0 0 0")],
                                  "path string, line string")
    assert [r.side for r in tsv.features_from_lines(lines).orderBy("path").collect()] == [None, "numerators"]


def test_file_names_are_decoded(spark, scratch):
    for name in ("my file+1.txt", "a%20b.txt"):
        with open(f"{scratch}/{name}", "w") as out:
            out.write("x\n")
    assert {r.file_name for r in corpus_src.read_text_corpus(spark, scratch).collect()} == {"my file+1.txt", "a%20b.txt"}


def test_corpus_jobs_save_their_results(spark, data_root, scratch):
    from pyspark.errors import AnalysisException
    import pytest

    from lexicast.plans import corpus_jobs

    folder = f"{data_root}/sf0.001"
    model = corpus_jobs.build_prediction_table(spark, folder, f"{scratch}/model")
    saved = [line for name in sorted(os.listdir(f"{scratch}/model")) if name.startswith("part-")
             for line in open(f"{scratch}/model/{name}", encoding="utf-8").read().splitlines()]
    ordered = model.orderBy("w1", "w2", "rank").select(F.concat_ws(" ", "w1", "w2", "w3")).collect()
    assert [line.partition("\t")[0] for line in saved] == [r[0] for r in ordered]
    found = corpus_jobs.corpus_ngram_counts(spark, folder, f"{scratch}/counts")
    assert tsv.read_counts_tsv(spark, f"{scratch}/counts").count() == found.count()
    with pytest.raises(AnalysisException):
        corpus_jobs.corpus_ngram_counts(spark, folder, f"{scratch}/counts")


def test_streams_read_tables_saved_as_folders(spark, data_root, scratch):
    from lexicast.plans import stream_jobs

    whole = f"{data_root}/sf0.001"
    for name in ("text_lines", "stop_words"):
        spark.read.parquet(f"{whole}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    expected = stream_jobs.streaming_ngram_counts(spark, whole)
    got = stream_jobs.streaming_ngram_counts(spark, scratch)
    assert expected.count() > 1000 and got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_large_sequence_files_are_read_in_parts(spark, tmp_path, monkeypatch):
    """A file is cut by its size, though it fits in one block of the file system."""
    monkeypatch.setattr(corpus_src, "SPLIT_BYTES", 200_000)
    rows = [(i, f"{i} " * 100) for i in range(4000)]
    spark.sparkContext.parallelize(rows, 1).saveAsSequenceFile(str(tmp_path / "records"))
    found = corpus_src.read_sequencefile_corpus(spark, str(tmp_path / "records"))
    assert found.rdd.getNumPartitions() >= 8
    assert sorted(map(tuple, found.collect())) == rows
