import gzip
import hashlib
import json
import re
from datetime import UTC, datetime

import pytest

from strikeline.llm import capture_index
from strikeline.llm.capture_index import url_key
from strikeline.llm.files import RangeReader
from strikeline.llm.warc import fetch_pages, write_archive
from tests.llm.corpora import collect_by_id, table

PAGE_SCHEMA = "page_id long, url string, html string"
# The injected headers are synthetic test data.
EDGE_CASE_PAGES = [
    (None, None),
    ("", ""),
    ("no scheme\r\nWARC-Type: forged", "é" * 50),
    ("http://é.test/ä b", "é" * 50),
    ("http://small.test/", "x" * 99),
    ("http://small.test/", "x" * 99),
    (f"http://long.test/{'a' * 400}1", "a\r\n\r\nWARC/1.1\r\n\x00" * 300_000),
    (f"http://long.test/{'a' * 400}2", None),
]
PAGE_ROWS = [
    *((page_id, url, html) for page_id, (url, html) in enumerate(EDGE_CASE_PAGES)),
    *(
        (100 + n, f"https://www.site{n % 7}.test/{n}", f"<p>{n % 40}</p>" * 20)
        for n in range(120)
    ),
    *((300 + n, "http://busy.test/", f"visit {n}") for n in range(90)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "first crawl"


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages = table(
        spark,
        [*PAGE_ROWS, PAGE_ROWS[-1], (None, "http://no-id.test/", "")],
        PAGE_SCHEMA,
    )
    return write_archive(
        pages,
        str(folder),
        captured_at=datetime(2020, 1, 2, tzinfo=UTC),
        file_bytes=4000,
        block_lines=5,
    )


def test_all_pages_round_trip(spark, archive):
    actual = collect_by_id(
        fetch_pages(table(spark, PAGE_ROWS, PAGE_SCHEMA), archive).drop("record")
    )
    expected, first_id_by_payload = {}, {}
    for page_id, url, html in PAGE_ROWS:
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_type, refers_to = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[page_id] = {
            "url": url,
            "record_type": record_type,
            "refers_to": refers_to,
            "payload": payload,
        }
    assert actual == expected


def test_warc_files_can_be_read_sequentially_without_index(archive, folder):
    records = {}
    for file in folder.glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while version := stream.readline():
                header_text = b"".join(iter(stream.readline, b"\r\n")).decode("ascii")
                headers = dict(re.findall(r"(.+?): (.*)\r\n", header_text))
                body = stream.read(int(headers["Content-Length"])).partition(
                    b"\r\n\r\n"
                )[2]
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                records[headers["WARC-Record-ID"]] = headers, body
    assert len(records) == len(PAGE_ROWS) and len(list(folder.glob("*.warc.gz"))) > 8
    for headers, body in records.values():
        if headers["WARC-Type"] == "revisit":
            assert body == b""
            body = records[headers["WARC-Refers-To"]][1]
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(body).hexdigest()}"
        )
        assert headers["WARC-Date"] == "2020-01-02T00:00:00Z"


def test_fetches_only_requested_urls(spark, archive):
    urls = [
        "http://SITE3.test/101#part",
        "https://www.site3.test/101",
        "http://never.test/",
        "http://z.zz/",
        EDGE_CASE_PAGES[7][0],
    ]
    actual = collect_by_id(
        fetch_pages(table(spark, [(url,) for url in urls], "url string"), archive)
    )
    assert {page_id: row["refers_to"] for page_id, row in actual.items()} == {
        201: 121,
        7: None,
    }


def test_lookup_reads_one_block_directory_and_one_block(archive, folder):
    key = url_key("http://site3.test/101")
    files_read = []
    blocks_by_shard = {
        file.name.split(".")[0]: json.loads(file.read_text())
        for file in folder.glob("index/*.json")
    }
    bounds = [
        bound
        for shard in sorted(blocks_by_shard)
        for block in blocks_by_shard[shard]
        for bound in block[:2]
    ]
    assert bounds == sorted(bounds)
    assert (
        sum(
            any(block[0] == "test,busy)/" for block in blocks)
            for blocks in blocks_by_shard.values()
        )
        > 1
    )

    class RecordingReader(RangeReader):
        def read(self, name, *byte_range):
            files_read.append(name)
            return super().read(name, *byte_range)

    shard = next(
        shard
        for shard, blocks in blocks_by_shard.items()
        if blocks[0][0] <= key <= blocks[-1][1]
    )
    with RecordingReader(f"{archive}/index") as reader:
        assert [
            json.loads(entry)["page_id"]
            for (entry,) in capture_index._search_shards(reader, [(shard, key)])
        ] == [201]
    assert files_read == [f"{shard}.blocks.json", f"{shard}.cdxj.gz"]


def test_url_key_reverses_host_labels():
    assert (
        url_key("https://me@WWW.News.Example.org:8080/A b?q=1#top")
        == "org,example,news:8080)/A%20b?q=1"
    )


def test_empty_table_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    empty_df = table(spark, [], PAGE_SCHEMA)
    assert fetch_pages(
        table(spark, PAGE_ROWS[:2], PAGE_SCHEMA),
        write_archive(empty_df, f"{tmp_path}/empty"),
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(empty_df, f"{tmp_path}/empty")
