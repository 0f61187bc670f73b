"""Bursts of n-grams against the best of all choices of runs, and empty inputs of the jobs over years."""

import math
import random
from collections import defaultdict

import pytest

from lexicast.operators import history


def best_runs(rows, charge):
    """The best disjoint runs by dynamic programming over all of them."""
    every, used, out = defaultdict(int), defaultdict(dict), {}
    for *gram, year, cnt in rows:
        every[gram[0], year] += cnt
        used[tuple(gram)][year] = cnt
    for gram, r in used.items():
        years = sorted(y for n, y in every if n == gram[0] and every[n, y] > 0)
        q = sum(r.values()) / sum(every[gram[0], y] for y in years)
        if not 0 < q < 0.5:
            continue
        gains = [r.get(y, 0) * math.log(2) + (every[gram[0], y] - r.get(y, 0)) * math.log((1 - 2 * q) / (1 - q)) for y in years]
        best = [(0.0, [])]
        for stop in range(1, len(years) + 1):
            choices = [best[stop - 1]]
            for start in range(stop):
                weight = sum(gains[start:stop])
                cnt = sum(r.get(y, 0) for y in years[start:stop])
                choices.append((best[start][0] + weight - charge, best[start][1] + [(years[start], years[stop - 1], cnt, weight)]))
            best.append(max(choices, key=lambda c: c[0]))
        for first, last, cnt, weight in best[-1][1]:
            out[gram + (first, last)] = (cnt, round(weight, 6))
    return out


@pytest.mark.parametrize("charge", [0.5, 5.0, 20.0])
def test_bursts_are_the_best_choice_of_runs(spark, charge):
    rng = random.Random(2)
    rows = [(n, f"w{i}", None, None, 1900 + y, rng.choice([0, 0, 1, 2, 5, 30 if (y // 5 + i) % 4 == 0 else 1]))
            for n in (1, 2) for i in range(12) for y in range(40) if rng.random() < 0.7 and y not in (7, 8)]
    table = spark.createDataFrame(rows, "n int, w1 string, w2 string, w3 string, year int, cnt long")
    got = {(r.n, r.w1, r.w2, r.w3, r.first_year, r.last_year): (r.cnt, round(r.weight, 6)) for r in history.bursts(table, charge).collect()}
    assert got == best_runs(rows, charge) and got
    assert all(weight > charge for _, weight in got.values())


def test_empty_tables(spark):
    assert history.bursts(spark.createDataFrame([], "n int, w1 string, w2 string, w3 string, year int, cnt long"), 5.0).collect() == []
    assert history.company_change(spark.createDataFrame([], "decade int, word string, neighbour string, m long")).collect() == []
    used = spark.createDataFrame([], "decade int, word string, n long")
    words, texts = spark.createDataFrame([("f", "w", 1)], "file_name string, word string, f long"), spark.createDataFrame([("f",)], "file_name string")
    assert [tuple(r) for r in history.date_texts(used, words, texts).collect()] == [("f", 0, None, None)]


def test_burst_step_works_out_the_usual_rate_once(spark):
    """An n-gram's logarithm is taken once, not for each year and each use in the step."""
    yearly = spark.createDataFrame([(1, "a", None, None, 1900, 50)], "n int, w1 string, w2 string, w3 string, year int, cnt long")
    plan = history.bursts(yearly, 5.0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("ln(") == 1
