"""Archives give back what was written, and runs merge into one order."""

import datetime as dt
import hashlib
import random

from cartwise.llm import warc


def test_merging_runs_equals_sorting():
    random.seed(5)
    for k in (0, 1, 2, 3, 6, 9):
        runs = [sorted(random.choices(range(30), k=random.randrange(12))) for _ in range(k)]
        left = [list(r) for r in runs]
        assert [left[r].pop(0) for r in warc.merge(runs)] == sorted(sum(runs, []))


def test_url_keys_put_sites_together():
    assert warc.url_key("https://www.a.example.com/x?y=1") == "com,example,a)/x?y=1"
    assert warc.url_key("") == ")/"
    assert warc.url_key("http://[broken") == "http://[broken"


def test_pages_come_back_in_global_order(spark):
    long, other = "é" * 600 + "\r\n\r\nWARC/1.1\r\n", "y" * 1000
    pages = [(1, "http://b.example/1", long), (2, "http://a.example/", long), (3, "http://b.example/1", long), (4, None, "short"), (5, "x y\nz", "short"), (6, "http://a.example/", None), (None, "http://n.example", other), (7, "http://a.example/", other), (7, "http://a.example/", other)]
    rows = [(i, u, h, dt.datetime(2024, 1, 1 + (i or 0) % 3), "x") for i, u, h in pages]
    df = spark.createDataFrame(rows, "page_id int, url string, html string, at timestamp, DIGEST string").repartition(4)
    folder = warc.new_folder(spark)
    warc.write_archives(df, folder, captured="at")
    out = warc.capture_index(spark, folder).collect()
    order = [(r.url_key, r.captured, r.page_id or "") for r in out]
    assert order == sorted(order) and len(out) == len(pages)
    texts = {str(i): (h or "").encode() for i, _, h in pages if i}
    for r in (r for r in out if r.page_id):
        assert (r.payload_bytes, r.payload_digest) == (len(texts[r.page_id]), hashlib.sha1(texts[r.page_id]).hexdigest())
    assert {(r.page_id, r.refers_to) for r in out if r.record_type == "revisit"} == {("1", "3"), ("2", "3"), (None, "7")}
    assert all(r.refers_to is None for r in out if r.record_type == "response")


def test_no_pages(spark):
    folder = warc.new_folder(spark)
    warc.write_archives(spark.createDataFrame([], "page_id int, url string, html string"), folder)
    assert warc.capture_index(spark, folder).count() == 0
