"""Write pages to WARC 1.1 files with a capture index, and fetch them by URL.

Each record is a separate gzip member, so it can be read by byte range. Payloads are deduplicated: later captures
are written as revisit records, whose index entries also include the byte range of the original response.
"""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    length,
    lit,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from strikeline.llm.capture_index import (
    BATCH_ROWS,
    URL_PUNCTUATION,
    look_up_urls,
    url_key,
    write_index,
)
from strikeline.llm.files import RangeReader, make_folder, new_file
from strikeline.llm.ids import deduplicate_by_id
from strikeline.operators.skew import join_skewed, get_shuffle_partitions
from strikeline.sources.parquet import qualify_path
from strikeline.workspace import store

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_HEADERS = b"\r\n\r\n"
BATCH_BYTES = 4 << 20
BYTE_RANGE_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "key": pa.string(),
        "record": BYTE_RANGE_TYPE,
    }
)
INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record": BYTE_RANGE_TYPE,
        "response": BYTE_RANGE_TYPE,
    }
)
PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "record": BYTE_RANGE_TYPE,
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 256 << 20,
    block_lines: int = 3000,
) -> str:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new shared ``folder`` and return its full path.

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads of at least
    ``min_revisit_bytes``, the smallest id is written as a response and the rest as revisits. Files roll over after
    the record that reaches ``file_bytes``, and index blocks hold ``block_lines`` lines. Capture time defaults to now.

    Null or malformed URLs are escaped in the record header and preserved verbatim in the index. Pages are never
    truncated. Null and duplicate ids follow the package conventions; other columns are ignored. Task retries are
    idempotent: they write the same files under the same names.
    """
    folder = make_folder(pages.sparkSession, folder)
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", payload),
        "page_id",
        "payload",
        "url",
    )
    pages = pages.withColumn("digest", sha2("payload", 256))

    dedup_candidates = store(
        pages.where(length("payload") >= min_revisit_bytes).select("page_id", "digest"),
        "payload-digests",
    )
    duplicate_digests = dedup_candidates.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("count")
    )
    duplicate_digests = store(duplicate_digests.where("count > 1"), "repeated-payloads")
    revisits = join_skewed(
        dedup_candidates, duplicate_digests, ["digest"], ["page_id"]
    ).where("refers_to < page_id")
    revisits = store(revisits.select("page_id", "refers_to"), "revisits")
    records = pages.repartition(get_shuffle_partitions(pages), "page_id").join(
        revisits, "page_id", "left"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        capture_rows = _write_files(
            (page for batch in batches for page in batch.to_pylist()),
            folder,
            timestamp,
            file_bytes,
        )
        return (
            pa.RecordBatch.from_pylist(list(rows), CAPTURE_SCHEMA)
            for rows in batched(capture_rows, BATCH_ROWS)
        )

    captures = records.sortWithinPartitions("page_id").mapInArrow(
        write_partition, from_arrow_schema(CAPTURE_SCHEMA)
    )
    captures = store(captures, "captures")
    responses = captures.select(
        col("page_id").alias("refers_to"), col("record").alias("response")
    )
    revisit_captures = captures.where("refers_to IS NOT NULL")
    resolved_revisits = join_skewed(
        revisit_captures,
        responses,
        ["refers_to"],
        ["page_id"],
        counts=duplicate_digests,
    )
    entries = resolved_revisits.unionByName(
        captures.where("refers_to IS NULL"), allowMissingColumns=True
    )
    write_index(
        entries.select(
            "key", to_json(struct(*INDEX_ENTRY_SCHEMA.names)).alias("entry")
        ),
        f"{folder}/index",
        block_lines,
    )
    return folder


def fetch_pages(urls: DataFrame, archive: str) -> DataFrame:
    """Look up each ``url`` in the index of the ``archive`` folder and read all its captures by byte range.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page), the full ``payload``
    (including for revisits) and the ``record`` byte range. URLs with the same key (see ``url_key``) match the same
    captures, and each capture is returned once even if requested repeatedly. A null URL matches pages archived
    without a URL, and a URL that was never captured returns no rows.
    """
    archive = qualify_path(urls.sparkSession, archive)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with RangeReader(archive) as reader:
            for batch in batches:
                pages, buffered_bytes = [], 0
                for entry in batch.to_pylist():
                    pages.append(_read_page(reader, entry))
                    if (
                        buffered_bytes := buffered_bytes + len(pages[-1]["payload"])
                    ) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(pages, PAGE_SCHEMA)
                        pages, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(pages, PAGE_SCHEMA)

    fields = inline(array(from_json("entry", from_arrow_schema(INDEX_ENTRY_SCHEMA))))
    entries = look_up_urls(urls, f"{archive}/index").select(fields)
    entries_by_file = entries.repartition(
        get_shuffle_partitions(urls),
        "record.file",
        expr(f"record.offset DIV {BATCH_BYTES}"),
    )
    return entries_by_file.sortWithinPartitions("record").mapInArrow(
        read_records, from_arrow_schema(PAGE_SCHEMA)
    )


def _write_files(
    pages: Iterator[dict], folder: str, timestamp: str, file_bytes: int
) -> Iterator[dict]:
    """Write the pages and yield their URL keys and byte ranges, which are valid only once the whole task succeeds."""
    for file_idx, first_page in enumerate(pages):
        file_name = (
            f"pages-{TaskContext.get().partitionId():05d}-{file_idx:05d}.warc.gz"
        )
        with new_file(f"{folder}/{file_name}") as stream:
            for page in chain([first_page], pages):
                gzip_member = gzip.compress(
                    _serialize_record(page, timestamp), 6, mtime=0
                )
                byte_range = {
                    "file": file_name,
                    "offset": stream.tell(),
                    "length": len(gzip_member),
                }
                stream.write(gzip_member)
                yield page | {
                    "payload": None,
                    "key": url_key(page["url"]),
                    "record": byte_range,
                }
                if stream.tell() >= file_bytes:
                    break


def _serialize_record(page: dict, timestamp: str) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{timestamp}/{page_id}/{page["digest"]}').urn}>"

    is_revisit = page["refers_to"] is not None
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = (
        http_headers.encode()
        + END_OF_HEADERS
        + (b"" if is_revisit else page["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": timestamp,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(page["refers_to"])
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + END_OF_HEADERS + block + END_OF_HEADERS


def _read_page(reader: RangeReader, entry: dict) -> dict:
    headers, payload = _read_record(reader, entry["record"])
    page = entry | {
        "page_id": int(headers["Page-ID"]),
        "record_type": headers["WARC-Type"],
        "payload": payload,
    }
    if headers["WARC-Type"] == "revisit":
        response_headers, page["payload"] = _read_record(reader, entry["response"])
        if response_headers["WARC-Record-ID"] != headers["WARC-Refers-To"]:
            raise ValueError(
                f"The index leads the revisit at {entry['record']} to the wrong response."
            )
        page["refers_to"] = int(response_headers["Page-ID"])
    return page


def _read_record(reader: RangeReader, byte_range: dict) -> tuple[dict[str, str], bytes]:
    """Return the WARC headers and HTTP body of the record at ``byte_range``."""
    record = gzip.decompress(
        reader.read(byte_range["file"], byte_range["offset"], byte_range["length"])
    )
    header_bytes, _, content = record.partition(END_OF_HEADERS)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return (
        headers,
        content[: int(headers["Content-Length"])].partition(END_OF_HEADERS)[2],
    )
