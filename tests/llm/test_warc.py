import base64
import hashlib

from meterline.llm.jobs import page_archive
from meterline.llm.warc import build_dictionary, read_archives, write_archives
from tests.llm.conftest import prose

DATE = "2024-01-01T00:00:00Z"


def test_archives_return_every_page(spark):
    # Made-up pages: copies, null and empty payloads, header-like text, a null and a broken address.
    tricky = "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: tricky, 6: prose(1, 20_000), 7: "<p>é</p>", 8: "x"}
    rows = [(i, None if i == 4 else f"http://example.com/\r\n{i}", t, "extra") for i, t in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, frame string")
    archives = write_archives(pages, DATE, archive_bytes=2_000)
    got = {int(r.record_id): r for r in read_archives(archives).collect()}
    assert got.keys() == html.keys()
    for i, text in html.items():
        data = (text or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].record_type == "revisit" or bytes(got[i].payload) == data
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: "7", 2: "7", 3: "4"}
    assert got[4].url is None and got[5].url == "http://example.com/5"


def test_small_payloads_can_stay_responses(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    got = sorted((r.record_id, r.record_type) for r in read_archives(write_archives(pages, DATE, least_revisit_bytes=3)).collect())
    assert got == [("1", "response"), ("2", "response"), ("3", "revisit"), ("4", "response"), ("4", "response")]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, DATE)).count() == 0


def test_dictionary_is_trained_on_many_records():
    assert build_dictionary([prose(i, 100).encode() for i in range(500)])[:4] == b"\x37\xa4\x30\xec"
    assert build_dictionary([b"few"]) == b"few" and build_dictionary([]) == b""


def test_pages_without_an_id_are_archived(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>one</p>"), (None, None, None)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    assert sorted((r.page_id is None, r.payload_bytes) for r in page_archive(spark, scratch).collect()) == [(False, 10), (True, 0)]
