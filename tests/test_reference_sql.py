"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

import math

import duckdb
import pytest

from lexicast.plans import corpus_jobs, file_jobs, history_jobs, model_jobs, reference_sql, suggestion_jobs, text_jobs

TABLES = ["ngram_records", "text_lines", "stop_words", "count_lines", "feature_lines", "model_lines", "documents",
          "lookup_contexts"]
NAMES = sorted(n[:-4].lower() for n in dir(reference_sql) if n.endswith("_SQL") and not n.startswith("_"))


def job(name):
    for module in (corpus_jobs, file_jobs, text_jobs, suggestion_jobs, model_jobs, history_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def canon(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return float(f"{v:.12g}")
    return v


def rows(records):
    return sorted((tuple(canon(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    got = job(name)(spark, folder)
    cols = got.columns
    expected = con.execute(f"SELECT {', '.join(repr(c).replace(chr(39), chr(34)) for c in cols)} FROM "
                           f"({getattr(reference_sql, name.upper() + '_SQL')})").fetchall()
    assert rows(got.collect()) == rows(expected)
    spark.catalog.clearCache()
