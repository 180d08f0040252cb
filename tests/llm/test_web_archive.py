"""Web archives: exact round trips of payloads, ids and references."""

import hashlib

from planar.llm import queries, web_archive
from planar.llm.web_archive import address_key, archive, number_of, record_id


def test_round_trip(spark):
    long = "é<p>" * 400
    rows = [(i, f"https://h{i % 3}.example.org/{i % 5}?q={i}", f"page {i}") for i in range(3000)]
    rows += [(5000 + i, "http://hot.example.org/", long) for i in range(50)]
    rows += [(-7, None, None), (-8, "not a url", ""), (-9, "http://[bad", "x"), (6000, "a b\nc", long), (1, "https://h1.example.org/1?q=1", "page 1")]
    pages = spark.createDataFrame(rows, "id long, url string, html string").selectExpr("id", "url", "encode(html, 'UTF-8') payload")
    found = archive(pages).collect()
    assert sorted(r["id"] for r in found) == sorted(r[0] for r in rows)
    texts = dict((r[0], (r[2] or "").encode()) for r in rows)
    for row in found:
        payload = texts[row["id"]]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        if len(payload) >= 1000 and row["id"] != 6000:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", 6000, None)
        else:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)


def test_empty_table(spark):
    assert archive(spark.createDataFrame([], "id long, url string, payload binary")).count() == 0


def test_names():
    assert address_key("http://a.example.com:80/x?y#z") == "com,example,a:80)/x?y"
    assert [number_of(record_id(n)) for n in (0, -1, 5, None, web_archive.BLOCK)] == [0, -1, 5, None, 1000]


def test_pages_by_host(spark, tmp_path):
    urls = {
        "http://Example.org/a": "example.org", "HTTPS://me:x@www.example.org:8080?q": "www.example.org", "https://example.org:#x": "example.org",
        "http://a@b@example.org": "example.org", "ftp://example.org": None, "http:///x": None, "http://:80/": None, " http://a.b": None, None: None,
        "http://x.y:8a/": "x.y:8a", "http://ÄB.de\n/": "Äb.de\n",
    }
    rows = [(i, url, None if i == 0 else "é" * i) for i, url in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    expected = {}
    for i, url, _ in rows:
        pages, size = expected.get(urls[url], (0, 0))
        expected[urls[url]] = (pages + 1, size + 2 * i)
    assert {r["host"]: (r["pages"], r["bytes"]) for r in queries.pages_by_host(spark, str(tmp_path)).collect()} == expected
