"""Archives: written, read back and compared with the pages."""

import hashlib

from strider.llm.warc import archived_pages, read_archives, resolve_revisits, write_archives


def test_round_trip(spark, tmp_path):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a/", long), (2, "http://b/\r\nX: y", long), (9, None, long), (3, "http://c/", "short"), (4, "http://d/", "short"),
            (5, "http://e/", None), (6, "http://f/", "x" * 1000), (7, "http://g/", "x" * 1000), (8, "", "y" * 999), (10, "", "y" * 999),
            (9, None, long), (None, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(resolve_revisits(pages), str(tmp_path / "archive"))
    found = read_archives(spark, str(tmp_path / "archive")).collect()
    refers = {1: 9, 2: 9, 6: 7}
    assert sorted((r.page_id or 0, r.refers_to or 0) for r in found) == sorted((i or 0, refers.get(i, 0)) for i, _, _ in rows)
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in found:
        assert r.payload_digest == hashlib.sha1(html[r.page_id]).hexdigest()
        assert (None if r.payload is None else bytes(r.payload)) == (None if r.page_id in refers else html[r.page_id])

    pages.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    again = archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes) for r in again) == sorted((i or 0, len(html[i])) for i, _, _ in rows)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0
