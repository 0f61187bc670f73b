"""Queries whose answer is an estimate, an iteration or a stream, checked against brute force."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from lexicast.plans import corpus_jobs, reference_sql, stream_jobs, text_jobs

TABLES = ["ngram_records", "text_lines", "stop_words", "count_lines", "feature_lines", "model_lines", "documents"]


@pytest.fixture(scope="module")
def small(data_root):
    folder = f"{data_root}/sf0.001"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_approx_distinct_within_five_percent(spark, small):
    folder, con = small
    exact = dict(con.execute(f"SELECT n, count(*) FROM ({reference_sql.CORPUS_NGRAM_COUNTS_SQL}) WHERE n > 0 GROUP BY n").fetchall())
    got = {r.n: r.approx_distinct for r in corpus_jobs.approx_distinct_ngrams(spark, folder).collect()}
    assert set(got) == {1, 2, 3}
    for n in (1, 2, 3):
        assert abs(got[n] - exact[n]) <= 0.05 * exact[n]


def test_heavy_hitters_against_all_trigrams(spark, small):
    folder, con = small
    tri = con.execute(reference_sql.TRIGRAM_COUNTS_SQL).fetchall()
    total = sum(r[3] for r in tri)
    got = {(r.w1, r.w2, r.w3): r.est_count for r in corpus_jobs.heavy_hitter_trigrams(spark, folder).collect()}
    must = {(a, b, c) for a, b, c, n in tri if n >= 0.001 * total}
    never = {(a, b, c) for a, b, c, n in tri if n < 0.0009 * total}
    assert must <= set(got) and not (set(got) & never)
    true = {(a, b, c): n for a, b, c, n in tri}
    assert all(abs(v - true[k]) <= 0.0001 * total for k, v in got.items())


def test_fanout_quantiles_rank_condition(spark, small):
    folder, con = small
    fan = sorted(r[0] for r in con.execute(
        f"SELECT count(*) FROM ({reference_sql.TRIGRAM_COUNTS_SQL}) GROUP BY w1, w2").fetchall())
    m = len(fan)
    for r in corpus_jobs.context_fanout_quantiles(spark, folder).collect():
        lo = sum(1 for f in fan if f < r.fanout)
        hi = sum(1 for f in fan if f <= r.fanout)
        assert lo - 0.01 * m <= r.q * m <= hi + 0.01 * m


def test_greedy_continuations_follow_rank_one(spark, small):
    folder, con = small
    best = {(a, b): c for a, b, c in con.execute(
        f"SELECT w1, w2, w3 FROM ({reference_sql.BUILD_PREDICTION_TABLE_SQL}) WHERE rank = 1").fetchall()}
    expected = {}
    for (a, b) in best:
        words, x, y = [], a, b
        while len(words) < 5 and (x, y) in best:
            z = best[(x, y)]
            words.append(z)
            x, y = y, z
        expected[(a, b)] = (" ".join(words), len(words))
    got = {(r.w1, r.w2): (r.continuation, r.length) for r in corpus_jobs.greedy_continuations(spark, folder).collect()}
    assert got == expected


def test_em_weights_match_numpy(spark, small):
    folder, con = small
    counts = con.execute(reference_sql.CORPUS_NGRAM_COUNTS_SQL).fetchall()
    uni = {r[1]: r[4] for r in counts if r[0] == 1}
    bi = {(r[1], r[2]): r[4] for r in counts if r[0] == 2}
    tri = {(r[1], r[2], r[3]): r[4] for r in counts if r[0] == 3}
    c0 = [r[4] for r in counts if r[0] == 0][0]
    test = Counter(tuple(r) for r in con.execute(
        f"WITH stop AS (SELECT coalesce(list(word), []) AS words FROM stop_words), "
        f"{reference_sql._TEST_TRIGRAMS} SELECT * FROM test").fetchall())
    rows = []
    for (a, b, c), k in test.items():
        p3 = tri.get((a, b, c), 0) / bi[(a, b)] if bi.get((a, b)) else 0.0
        p2 = bi.get((b, c), 0) / uni[b] if uni.get(b) else 0.0
        p1 = uni.get(c, 0) / c0
        if p1 + p2 + p3 > 0:
            rows.append((k, p3, p2, p1))
    occ = np.array([r[0] for r in rows], dtype=float)
    p = np.array([r[1:] for r in rows])
    lam = np.array([1 / 3] * 3)
    for _ in range(30):
        mix = p @ lam
        new = (occ[:, None] * p * lam / mix[:, None]).sum(axis=0) / occ.sum()
        done = np.abs(new - lam).max() < 1e-9
        lam = new
        if done:
            break
    got = text_jobs.em_interpolation_weights(spark, folder).first()
    assert np.allclose([got.lambda3, got.lambda2, got.lambda1], lam, atol=1e-7)
    assert math.isclose(sum([got.lambda3, got.lambda2, got.lambda1]), 1.0, rel_tol=1e-9)


def test_streamed_table_equals_batch_table(spark, small, scratch):
    folder, _ = small
    streamed = stream_jobs.streaming_prediction_table(spark, folder, f"{scratch}/model")
    batch = text_jobs.text_lines_prediction_table(spark, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_streamed_counts_equal_batch_counts(spark, small, scratch):
    from lexicast.operators.ngrams import corpus_counts
    from lexicast.sources.tables import read_table

    folder, _ = small
    streamed = stream_jobs.streaming_ngram_counts(spark, folder, f"{scratch}/counts")
    batch = corpus_counts(read_table(spark, folder, "text_lines"), "line", text_jobs.text_profile(spark, folder))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_daily_counts_match_brute_force(spark, small, scratch):
    folder, con = small
    rows = con.execute(
        "WITH stop AS (SELECT coalesce(list(word), []) AS words FROM stop_words), "
        "tl AS (SELECT CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day, "
        "list_filter(list_transform(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), "
        "lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), "
        "lambda x: regexp_full_match(x, '[\\x{05D0}-\\x{05EA}]+') AND NOT list_contains(stop.words, x)) AS t "
        "FROM text_lines, stop), tpos AS (SELECT day, unnest(range(1, len(t) + 1)) AS i, t FROM tl) "
        "SELECT day, t[i], t[i+1], t[i+2], count(*) FROM tpos WHERE i + 2 <= len(t) GROUP BY ALL").fetchall()
    expected = {(d, a, b, c): n for d, a, b, c, n in rows}
    got = {(r.day, r.w1, r.w2, r.w3): r.cnt for r in
           stream_jobs.streaming_daily_trigram_counts(spark, folder, f"{scratch}/daily").collect()}
    assert got == expected


def test_next_words_for_given_contexts(spark, small):
    folder, con = small
    expected = con.execute(
        f"SELECT c.context_id, m.* FROM read_parquet('{folder}/lookup_contexts.parquet') c "
        f"JOIN ({reference_sql.BUILD_PREDICTION_TABLE_SQL}) m USING (w1, w2) WHERE m.rank <= 5").fetchall()
    got = text_jobs.top_k_for_given_contexts(spark, folder).collect()
    assert got and sorted((r.context_id, r.rank, r.w3) for r in got) == sorted((r[0], r[5], r[3]) for r in expected)


def test_repeated_null_and_unknown_contexts(spark):
    model = spark.createDataFrame([("a", "b", "c", 0.5, 1)], "w1 string, w2 string, w3 string, p float, rank int")
    asked = [(i, "a", "b") for i in range(200)] + [(200, None, "b"), (201, "a", "x"), (202, "a ", "b")]
    found = text_jobs.next_words(spark.createDataFrame(asked, "context_id long, w1 string, w2 string"), model)
    assert sorted(r.context_id for r in found.collect()) == list(range(200))


def test_daily_log_scores_add_up_to_the_overall_one(spark, small):
    folder, con = small
    rows = text_jobs.context_perplexity_by_day(spark, folder).collect()
    total = text_jobs.held_out_log_score(spark, folder).first()
    days = con.execute("SELECT DISTINCT CAST(modified_at AT TIME ZONE 'UTC' AS DATE) FROM text_lines").fetchall()
    assert sorted(r.day for r in rows) == sorted(d for d, in days)
    assert sum(r.test_trigrams for r in rows) == total.test_trigrams and sum(r.scored for r in rows) == total.scored
    mean = sum(r.scored * r.mean_neg_log_p for r in rows if r.scored) / total.scored
    assert math.isclose(mean, total.mean_neg_log_p, rel_tol=1e-9)


def test_collocations_match_brute_force(spark, small):
    folder, con = small
    stops = {w for w, in con.execute("SELECT word FROM stop_words").fetchall()}
    pairs = Counter()
    for text, in con.execute("SELECT text FROM ngram_records WHERE text IS NOT NULL").fetchall():
        fields = text.split("\t")
        if len(fields) == 5 and re.fullmatch("[0-9]{4}", fields[1]) and all(re.fullmatch("[0-9]+", x) for x in fields[2:]):
            words = [w.strip("".join(map(chr, range(33)))) for w in re.split("[ \t\n\r\f]+", fields[0])]
            words = [w for w in words if re.fullmatch("[\u05d0-\u05ea]+", w) and w not in stops]
            for pair in zip(words, words[1:]):
                pairs[int(fields[1]) // 10 * 10, *pair] += int(fields[2])
    first, second, totals = Counter(), Counter(), Counter()
    for (d, a, b), k in pairs.items():
        first[d, a] += k
        second[d, b] += k
        totals[d] += k
    expected = {}
    for (d, a, b), k in pairs.items():
        n, r, c = totals[d], first[d, a], second[d, b]
        if k * n > r * c:
            cells = [(k, r, c), (r - k, r, n - c), (c - k, n - r, c), (n - r - c + k, n - r, n - c)]
            expected[d, a, b] = 2 * sum(o * math.log(o * n / (x * y)) for o, x, y in cells if o)
    got = corpus_jobs.decade_collocations(spark, folder).collect()
    assert Counter(r.decade for r in got) == {d: min(100, m) for d, m in Counter(d for d, _, _ in expected).items()}
    assert all(abs(expected[r.decade, r.w1, r.w2] - r.llr) <= 0.0006 and pairs[r.decade, r.w1, r.w2] == r.cnt for r in got)
    for d in {r.decade for r in got}:
        best = sorted((v for k, v in expected.items() if k[0] == d), reverse=True)[:100]
        mine = [r.llr for r in sorted(got, key=lambda r: r.rank) if r.decade == d]
        assert all(abs(x - y) <= 0.0006 for x, y in zip(best, mine))


def test_streamed_ingest_equals_batch_validation(spark, small, scratch):
    folder, _ = small
    streamed = stream_jobs.streaming_corpus_ingest(spark, folder, f"{scratch}/ingest")
    batch = corpus_jobs.corpus_record_validation(spark, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_sampled_table_is_the_model_of_its_sample(spark, small):
    from lexicast.operators.ngrams import corpus_counts
    from lexicast.plans.prediction import model_from_counts

    folder, _ = small
    records, profile = corpus_jobs.corpus(spark, folder)
    sample = corpus_jobs.sampled_records(records, 0.1, 20090715)
    expected = model_from_counts(corpus_counts(sample, "text", profile))
    got = corpus_jobs.sampled_prediction_table(spark, folder)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert 0 < got.count() < corpus_jobs.build_prediction_table(spark, folder).count()


def test_resumed_staged_build_equals_one_shot_build(spark, small, scratch):
    from lexicast.plans import staged

    folder, _ = small
    records, profile = corpus_jobs.corpus(spark, folder)
    run = f"{scratch}/staged"
    with pytest.raises(staged.StageLimit):
        staged.staged_prediction_build(spark, records, "text", profile, run, stop_after="denominators")
    resumed = corpus_jobs.resume_prediction_build(spark, folder, run_dir=run)
    direct = corpus_jobs.build_prediction_table(spark, folder)
    assert resumed.exceptAll(direct).count() == 0 and direct.exceptAll(resumed).count() == 0
