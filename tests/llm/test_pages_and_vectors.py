"""URL rules, web archives and vector search against plain Python versions, on made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from campaignlake.llm.url_rules import Rule, judge_urls
from campaignlake.llm.vector_search import top_vectors
from campaignlake.llm.warc import Bundle, read_archive, write_archive

RULES = [Rule("com", "/", "allow"), Rule("ex.com", "/en", "block"), Rule("www.ex.com", "/en/a", "allow"), Rule("ex.com", "/en", "allow"), Rule("com", "/ab", "block"), Rule("b.com", "/", "allow")]
URLS = {
    None: (None, "allow"), "": (None, "allow"), "no scheme.com/": (None, "allow"), "http://EX.com/en": ("ex.com/en", "block"),
    "http://a.ex.com/english?x": ("ex.com/en", "block"), "http://www.ex.com/en/ab#x": ("www.ex.com/en/a", "allow"),
    "http://notex.com/en": ("com/", "allow"), "http://ex.com?u=/en": (None, "allow"), "http://ex.com:80/en": (None, "allow"),
    "http://b.com/abc": ("b.com/", "allow"),
}


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    for limit in (1 << 20, 0):
        found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, RULES, most_bytes=limit).collect()}
        assert found == dict(enumerate(URLS.values()))


def test_archive_round_trip(spark, scratch):
    html = {1: None, 2: "", 3: "é" * 60, 4: "é" * 60, 5: "short", 6: "short", 7: "x" * 3_000_000, 0: "é" * 60}
    pages = spark.createDataFrame([(i, f"http://a b/{i}", h, "x") for i, h in html.items()], "page_id long, url string, html string, digest string")
    index = write_archive(pages, scratch)
    found = {int(r.page_id): r for r in read_archive(index, scratch).collect()}
    for i, h in html.items():
        data = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", "0") if i in (3, 4) else ("response", None))
    row = index.where("record_id = '<urn:page:7>'").first()
    headers, block = Bundle(scratch, row.bundle).record(row.frame, row.offset, row.length)
    assert headers["WARC-Record-ID"] == "<urn:page:7>" and block.endswith(b"x" * 3_000_000)
    assert read_archive(write_archive(pages.limit(0), scratch), scratch).count() == 0


def test_best_vectors_are_exact(spark):
    pick = np.random.default_rng(2)
    rows = [(i, [float(x) for x in pick.normal(0, 0.1, 16)]) for i in range(900)]
    rows += [(900 + i, rows[50][1]) for i in range(300)] + [(2000, None), (2050, [1.0, None]), (2100, [float("nan")]), (None, [1.0]), (2150, [0.5])]
    docs = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    usable = [(i, np.floor(256 * np.float32(v).astype(float)).astype(int)) for i, v in rows if i is not None and (i < 2000 or i == 2150)]
    want = set()
    for i, q in usable:
        if i % 50 == 0:
            scores = sorted((-int(q[: len(v)] @ v[: len(q)]), j) for j, v in usable if j != i)[:5]
            want |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores)}
    assert {tuple(r) for r in top_vectors(docs, F.col("vec_id") % 50 == 0).collect()} == want
    assert top_vectors(docs.limit(0), F.lit(True)).count() == 0
