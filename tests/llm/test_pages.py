import gzip
import hashlib
import io
import random

from pyspark.sql import functions as F

from lexicast.llm import url_filter, warc
from lexicast.llm.components import connected_components


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(300, 360)] + [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [(1000 + i, 999) for i in range(200)] + [(5, 5), (None, 3)]
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x
    for a, b in edges:
        if a is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {x: find(x) for x in root} and len(got) == len(root)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def page(*links):
    return "<html><head>" + "".join(links) + "</head><body>x</body></html>"


def test_rules_and_aliases(spark):
    canonical, refresh = '<link rel="canonical" href="%s">', '<META http-equiv=refresh content="0; url=%s">'
    rows = [(1, "http://A.Example.com/en/x?q#f", page(), "example.com/en/", "block"),
            (2, "https://www.example.com/en/", page(), "www.example.com/en/", "allow"),
            (3, "http://shop.com", page(), None, "allow"),
            (4, "http://shop.com/de", page(), "com/", "allow"),
            (5, "http://old.org/a", page(refresh % "http://b.net/es/1"), None, "block"),
            (6, "http://older.org/a", page(canonical % "https://old.org/a#top"), None, "block"),
            (7, "http://mixed.org/a/b", page("<link href='../c' rel=canonical>", canonical % "/c"), None, "allow"),
            (8, "http://safe.org/1", page(canonical % "http://b.net/fr/2", refresh % "//good.com/"), None, "allow"),
            (9, "http://b.net/fr/2", None, "net/fr/", "block"),
            (10, None, page(canonical % "http://b.net/fr/2"), None, "allow"), (11, "no scheme", "", None, "allow"),
            (11, "no scheme", "", None, "allow")]
    pages = spark.createDataFrame([(*r[:3], "clash") for r in rows], "page_id long, url string, html string, host string")
    got = url_filter.judge_urls(pages, url_filter.declared_aliases(pages))
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in got.collect()) == sorted((r[0], r[3] or "", r[4]) for r in rows)
    first = got.where("page_id = 1").first()
    assert (first.host, first.path) == ("a.example.com", "/en/x")
    assert url_filter.judge_urls(pages.limit(0), url_filter.declared_aliases(pages.limit(0))).count() == 0


def test_archives_return_every_page(spark, scratch):
    long, odd = "ü" * 600, "WARC/1.1\r\n\r\n\x00 text"
    rows = [(1, "http://a b\n", long), (2, None, long), (3, "u", long), (3, "u", long), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", odd), (8, "u", "x" * 2_000_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, refers_to string")
    written = warc.write_monolithic(warc.with_originals(pages), f"{scratch}/one")
    got = warc.read_archives(warc.normalise_archives(written, f"{scratch}/many")).collect()

    def expected(i, html):
        raw = (html or "").encode()
        refers = 3 if html == long and i < 3 else None
        return (i, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if refers else "response", refers or 0)
    assert sorted((*r[:4], r[4] or 0) for r in got) == sorted(expected(i, h) for i, _, h in rows)


def test_each_record_is_a_member():
    records = [warc.record_bytes(i, "u", "text %d" % i, None) for i in range(5)]
    out = io.BytesIO()
    places = list(warc.normalise_archive(io.BytesIO(gzip.compress(b"".join(records))), out))
    assert [gzip.decompress(out.getvalue()[o:o + n]) for o, n, _ in places] == records


def test_archives_of_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    written = warc.write_monolithic(warc.with_originals(empty), f"{scratch}/one")
    assert warc.read_archives(warc.normalise_archives(written, f"{scratch}/many")).count() == 0
