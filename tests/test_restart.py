"""Restartable jobs: staged builds, shard upserts and streams give the same result however they are stopped."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexicast import profiles
from lexicast.operators.ngrams import corpus_counts
from lexicast.plans import staged
from lexicast.plans.prediction import model_from_counts
from lexicast.sources import committed
from lexicast.streaming import ngram_stream as ns

LINES = ["a b c d", "a b c", "b c d a", "x a b c", "", "c", "a b", "d d d d"]
PROFILE = profiles.TextProfile("[a-z]", ("x",))


def corpus(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(LINES)], "record_id long, text string")


def test_staged_build_resumes_after_every_stage(spark, scratch):
    direct = model_from_counts(corpus_counts(corpus(spark), "text", PROFILE)).collect()
    run = f"{scratch}/run"
    for stop in staged.STAGES[:-1]:
        with pytest.raises(staged.StageLimit):
            staged.staged_prediction_build(spark, corpus(spark), "text", PROFILE, run, stop_after=stop)
    final = staged.staged_prediction_build(spark, corpus(spark), "text", PROFILE, run).collect()
    assert sorted(map(tuple, final)) == sorted(map(tuple, direct))
    again = staged.staged_prediction_build(spark, corpus(spark), "text", PROFILE, run).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, direct))
    assert all(len(committed.list_names(spark, f"{run}/{s}")) == 1 for s in staged.STAGES)


def test_partial_stage_output_is_never_read(spark, scratch):
    run = f"{scratch}/run"
    os.makedirs(f"{run}/counts/attempt-broken")  # an attempt that never committed
    pd.DataFrame({"n": [1]}).to_parquet(f"{run}/counts/attempt-broken/part-0.parquet")
    out = staged.staged_prediction_build(spark, corpus(spark), "text", PROFILE, run)
    direct = model_from_counts(corpus_counts(corpus(spark), "text", PROFILE))
    assert out.exceptAll(direct).count() == 0 and direct.exceptAll(out).count() == 0


def shards(spark, rows):
    return spark.createDataFrame(rows, "shard string, n int, w1 string, w2 string, w3 string, cnt long")


def test_upsert_applies_each_shard_once(spark, scratch):
    a = [("s/a", 1, "x", None, None, 2), ("s/a", 0, None, None, None, 2)]
    b = [("s/b", 1, "x", None, None, 3), ("s/b", 1, "y", None, None, 1), ("s/b", 0, None, None, None, 4)]
    table = f"{scratch}/table"
    staged.upsert_shards(spark, table, shards(spark, a))
    staged.upsert_shards(spark, table, shards(spark, a))  # delivered again
    out = staged.upsert_shards(spark, table, shards(spark, a + b))
    got = {(r.n, r.w1): r.cnt for r in out.collect()}
    assert got == {(1, "x"): 5, (1, "y"): 1, (0, None): 6}
    assert staged.upsert_shards(spark, table, shards(spark, b)).count() == 3


def write_stream_files(folder, lines, per_file, prefix):
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(lines), per_file):
        chunk = lines[i:i + per_file]
        pd.DataFrame({"line": chunk}).to_parquet(f"{folder}/{prefix}-{i:05d}.parquet")


def test_stream_counts_survive_restart(spark, scratch):
    src = f"{scratch}/src"
    schema = "line string"
    write_stream_files(src, LINES[:4], 2, "first")
    state = f"{scratch}/state"
    ns.count_stream(spark, ns.read_stream(spark, src, schema), "line", PROFILE, f"{state}/t", f"{state}/cp")
    write_stream_files(src, LINES[4:], 2, "later")  # new input arriving after a stop
    ns.count_stream(spark, ns.read_stream(spark, src, schema), "line", PROFILE, f"{state}/t", f"{state}/cp")
    got = ns.current_counts(spark, f"{state}/t")
    lines = spark.createDataFrame([(t,) for t in LINES], schema)
    expected = corpus_counts(lines, "line", PROFILE)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_counts_are_not_held_by_executors(spark, scratch):
    write_stream_files(f"{scratch}/src", LINES, 2, "part")
    ns.count_stream(spark, ns.read_stream(spark, f"{scratch}/src", "line string"), "line", PROFILE, f"{scratch}/t", f"{scratch}/cp")
    assert "state" not in os.listdir(f"{scratch}/cp")
    assert ns.current_counts(spark, f"{scratch}/t").where("n = 0").first().cnt == sum(len(t.replace("x", "").split()) for t in LINES)


def test_quarantine_diverts_late_lines(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    batches = [[("f1", 0, "a b", base + dt.timedelta(days=10))],
               [("f2", 0, "c d", base + dt.timedelta(days=1)), ("f3", 0, "e f", base + dt.timedelta(days=9))]]
    for i, rows in enumerate(batches):
        frame = pd.DataFrame(rows, columns=["file_name", "offset", "line", "modified_at"])
        frame.to_parquet(f"{src}/p{i}.parquet", coerce_timestamps="us")
    schema = "file_name string, offset long, line string, modified_at timestamp"
    out = f"{scratch}/out"
    ns.quarantine_stream(spark, ns.read_stream(spark, src, schema), out, f"{scratch}/cp")
    late = [r.file_name for r in ns.quarantined_lines(spark, out).collect()]
    assert late == ["f2"]


def test_stream_counts_with_snapshots_equal_batch_counts(spark, scratch):
    src = f"{scratch}/src"
    write_stream_files(src, LINES, 1, "line")  # one line per file: many batches
    state = f"{scratch}/state"
    ns.count_stream(spark, ns.read_stream(spark, src, "line string"), "line", PROFILE, f"{state}/t", f"{state}/cp",
                    compact_every=3)
    assert committed.committed_units(spark, f"{state}/t-snapshots")
    got = ns.current_counts(spark, f"{state}/t")
    lines = spark.createDataFrame([(t,) for t in LINES], "line string")
    expected = corpus_counts(lines, "line", PROFILE)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


LINE_SCHEMA = "file_name string, offset long, line string, modified_at timestamp"


def write_arrivals(folder, part, days):
    """One Parquet file of made-up lines, each modified so many days after New Year, 23:30 UTC."""
    base = dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    rows = [(f"f{part}", i, "a b c", base + dt.timedelta(days=d)) for i, d in enumerate(days)]
    os.makedirs(folder, exist_ok=True)
    frame = pd.DataFrame(rows, columns=["file_name", "offset", "line", "modified_at"])
    frame.to_parquet(f"{folder}/p{part}.parquet", coerce_timestamps="us")


def test_quarantine_sees_late_lines_within_a_batch(spark, scratch, monkeypatch):
    monkeypatch.setattr(ns, "BLOCK_ROWS", 2)
    write_arrivals(f"{scratch}/src", 0, [0, 5, 4, 1, 9, 6, 8])
    ns.quarantine_stream(spark, ns.read_stream(spark, f"{scratch}/src", LINE_SCHEMA), f"{scratch}/out", f"{scratch}/cp")
    assert sorted(r.offset for r in ns.quarantined_lines(spark, f"{scratch}/out").collect()) == [3, 5]


def test_files_of_one_batch_are_judged_oldest_first(spark, scratch):
    for age, (part, days) in enumerate([(2, [0]), (1, [9]), (0, [1, 8])]):
        write_arrivals(f"{scratch}/src", part, days)
        os.utime(f"{scratch}/src/p{part}.parquet", (10**9 + age, 10**9 + age))
    lines = ns.read_stream(spark, f"{scratch}/src", LINE_SCHEMA, bytes_per_batch=1 << 30)
    ns.quarantine_stream(spark, lines, f"{scratch}/out", f"{scratch}/cp")
    assert len(committed.list_names(spark, f"{scratch}/out/lines")) == 1
    assert [(r.file_name, r.offset) for r in ns.quarantined_lines(spark, f"{scratch}/out").collect()] == [("f0", 0)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_daily_counts_drop_late_lines_and_survive_restart(spark, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for part, days in enumerate([[0, 3], [20, 5, 7], [21, 40, 22, 30]]):  # 5 and 22 come over 14 days late
            write_arrivals(f"{scratch}/src", part, days)
            lines = ns.read_stream(spark, f"{scratch}/src", LINE_SCHEMA)
            ns.daily_trigram_stream(spark, lines, PROFILE, f"{scratch}/out", f"{scratch}/cp")
        got = {r.day: r.cnt for r in ns.final_daily_counts(spark, f"{scratch}/out").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {dt.date(2026, 1, 1) + dt.timedelta(days=d): 1 for d in (0, 3, 7, 20, 21, 30, 40)}
