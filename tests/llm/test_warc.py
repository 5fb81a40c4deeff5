import base64
import hashlib
import io

from tillroll.llm import warc


def test_archives_return_every_page(spark, data_dir, tmp_path):
    pages = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").collect()]
    pages += [(1000, None, None), (1001, "http://a.example/\r\nx y", ""), (1002, "", "é" * 5000), (1003, "u", "é" * 5000), (1004, "u", "é" * 5000),
              (1005, "u", "\r\n\r\nWARC/1.1\r\n"), (None, "u", "é" * 5000), (None, None, "only here")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, kept string")
    folder = f"{tmp_path}/archives"
    warc.write_archives(table, folder)
    found = {(r.page_id, r.payload_digest): tuple(r)[1:] for r in warc.read_archives(spark, folder).collect()}
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    assert len(found) == len(pages)
    for i, _, html in pages:
        data = (html or "").encode()
        name = base64.b32encode(hashlib.sha1(data).digest()).decode()
        other = largest[html or ""] if i is not None and largest[html or ""] != i else None
        assert found[i, name] == (len(data), name, "response" if other is None else "revisit", other) or i is None


def test_small_payloads_are_not_revisits(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    warc.write_archives(table, f"{tmp_path}/a", min_revisit_bytes=5)
    assert {r.record_type for r in warc.read_archives(spark, f"{tmp_path}/a").collect()} == {"response"}
    warc.write_archives(table.limit(0), f"{tmp_path}/b")
    assert warc.read_archives(spark, f"{tmp_path}/b").count() == 0


def test_dictionary_shrinks_records():
    records = [warc.record(i, f"http://a.example/{i}", f"<html><head><title>Page {i}</title></head><body>{i * 7919}</body></html>".encode(), None, "2024-01-01T00:00:00Z")
               for i in range(3000)]
    target = io.BytesIO()
    warc.write_archive(target, records)
    assert len(target.getvalue()) < 0.35 * sum(map(len, records))
    target.seek(0)
    assert [warc.describe(*r)["page_id"] for r in warc.read_archive(target)] == list(range(3000))
