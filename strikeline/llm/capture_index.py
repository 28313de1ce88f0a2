"""A two-level capture index: sorted lines in compressed blocks, plus a sparse index of those blocks.

Spark range-partitions and sorts the lines by key into shards. Each shard has a block index with one entry per
block, and a small manifest table stores each shard's key range. A lookup searches the manifest, then the shard's
block index, and fetches the block with a byte-range read.
"""

import gzip
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strikeline.llm.files import RangeReader, make_folder, new_file
from strikeline.operators.skew import get_shuffle_partitions

MAX_SHARDS = 20_000
BATCH_ROWS = 2000
SHARD_SCHEMA = "shard string, first_key string, last_key string"
URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
# Block indexes truncate keys to this length to bound their size. Blocks store the full key.
DIRECTORY_KEY_CHARS = 256


def url_key(url: str | None) -> str:
    """Return a SURT-style key, reversing the host so a site and its subdomains sort together: ``org,example)/a?b``.

    The host is lowercased, and the scheme, a leading ``www.`` and the fragment are dropped. A missing URL maps to ``-``.
    """
    if not url:
        return "-"
    host, port, path_and_query = re.match(
        r"(?:[^/?#]*://)?(?:[^/?#]*@)?([^/?#:]*)([^/?#]*)([^#]*)", url
    ).groups()
    labels = host.lower().removeprefix("www.").split(".")
    return quote(
        f"{','.join(reversed(labels))}{port})/{path_and_query.removeprefix('/')}",
        safe=URL_PUNCTUATION,
    )


def write_index(entries: DataFrame, index_dir: str, lines_per_block: int) -> None:
    """Write a new index from the ``key`` and single-line ``entry`` columns. A hot key can span multiple shards."""
    index_dir = make_folder(entries.sparkSession, index_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = batched(batches_to_rows(batches, "key", "entry"), lines_per_block)
        if (first_block := next(blocks, None)) is None:
            return
        shard = f"shard-{TaskContext.get().partitionId():05d}"
        block_index = []
        with new_file(f"{index_dir}/{shard}.cdxj.gz") as stream:
            for block in chain([first_block], blocks):
                compressed = gzip.compress(
                    "".join(f"{key} {entry}\n" for key, entry in block).encode(),
                    6,
                    mtime=0,
                )
                block_index.append(
                    (
                        _truncate_key(block[0][0]),
                        _truncate_key(block[-1][0]),
                        stream.tell(),
                        len(compressed),
                    )
                )
                stream.write(compressed)
        with new_file(f"{index_dir}/{shard}.blocks.json") as stream:
            stream.write(json.dumps(block_index).encode())
        yield pa.record_batch(
            {
                "shard": [shard],
                "first_key": [block_index[0][0]],
                "last_key": [block_index[-1][1]],
            }
        )

    n_shards = min(get_shuffle_partitions(entries), MAX_SHARDS)
    sorted_entries = entries.repartitionByRange(
        n_shards, "key", "entry"
    ).sortWithinPartitions("key", "entry")
    sorted_entries.mapInArrow(write_shard, SHARD_SCHEMA).write.parquet(
        f"{index_dir}/shards"
    )


def look_up_urls(urls: DataFrame, index_dir: str) -> DataFrame:
    """Return one ``entry`` per index line whose key matches any input ``url``, reading only the required blocks."""
    spark = urls.sparkSession
    manifest = spark.read.schema(SHARD_SCHEMA).parquet(f"{index_dir}/shards").collect()
    shards = spark.sparkContext.broadcast(
        [(row.first_key, row.last_key, row.shard) for row in sorted(manifest)]
    )

    def find_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (
            key
            for batch in batches
            for key in {url_key(url) for url in batch["url"].to_pylist()}
        )
        return rows_to_batches(
            (
                (shard, key)
                for key in keys
                for (shard,) in _find_covering_entries(shards.value, key)
            ),
            "shard",
            "key",
        )

    def find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with RangeReader(index_dir) as reader:
            yield from rows_to_batches(
                _search_shards(reader, batches_to_rows(batches, "shard", "key")),
                "entry",
            )

    requests = (
        urls.select("url")
        .mapInArrow(find_shards, "shard string, key string")
        .distinct()
    )
    requests = requests.repartition(
        get_shuffle_partitions(urls), "shard"
    ).sortWithinPartitions("shard", "key")
    return requests.mapInArrow(find_lines, "entry string")


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in columns), strict=True)


def rows_to_batches(rows: Iterable[tuple], *columns: str) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, BATCH_ROWS):
        yield pa.record_batch(
            [list(values) for values in zip(*chunk, strict=True)], list(columns)
        )


def _truncate_key(key: str) -> str:
    return key[:DIRECTORY_KEY_CHARS]


def _find_covering_entries(range_index: list, key: str) -> list:
    """Binary search a sorted index for entries whose range contains ``key``, and return them without their bounds."""
    start = bisect_left(range_index, _truncate_key(key), key=lambda entry: entry[1])
    return [
        entry[2:]
        for entry in range_index[
            start : bisect_right(
                range_index, _truncate_key(key), key=lambda entry: entry[0]
            )
        ]
    ]


def _search_shards(
    reader: RangeReader, requests: Iterable[tuple[str, str]]
) -> Iterator[tuple[str]]:
    """Yield matching entries. Requests must be sorted by shard and key so each block index and block is read once."""

    @lru_cache(maxsize=1)
    def read_block_index(shard: str) -> list:
        return json.loads(reader.read(f"{shard}.blocks.json"))

    @lru_cache(maxsize=2)
    def read_block(shard: str, offset: int, length: int) -> list[list[str]]:
        lines = (
            gzip.decompress(reader.read(f"{shard}.cdxj.gz", offset, length))
            .decode()
            .split("\n")
        )
        return [line.split(" ", 1) for line in lines[:-1]]

    for shard, key in requests:
        for offset, length in _find_covering_entries(read_block_index(shard), key):
            lines = read_block(shard, offset, length)
            start, end = (
                search(lines, key, key=lambda line: line[0])
                for search in (bisect_left, bisect_right)
            )
            yield from ((entry,) for _, entry in lines[start:end])
