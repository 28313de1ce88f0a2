"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "count",
    "size",
    "rank",
    "line",
    "offset",
    "start",
    "words",
    "digest",
    "spans",
    "label",
    "a.b",
)
EDGE_CASE_TEXTS = (None, "", " \t\r\n", "x", "ÉCOLE École\u00a0école \u212a \x00 😀")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame in random row order, with extra columns that collide with the operators' internal names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    random.Random(0).shuffle(records)
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, texts: Mapping[int, str | None], untidy: bool = False
) -> DataFrame:
    """Build a documents DataFrame from a mapping of ID to text.

    ``untidy`` adds rows that operators must ignore: an exact duplicate, a duplicate ID with null text, and a null ID.
    """
    rows = list(texts.items())
    if untidy:
        doc_id, text = next(row for row in rows if row[1])
        rows += [(doc_id, text), (doc_id, None), (None, text)]
    return table(spark, rows, "doc_id long, text string")


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(df.columns[0]): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def make_random_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = make_random_words(rng, rng.randrange(2))
    return words


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def blank_separated(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def compute_connected_components(
    ids: Iterable[int], are_linked: Callable[[int, int], bool]
) -> dict[int, dict]:
    """Compute ``component_id`` and ``n_links`` for each ID by comparing all pairs."""
    ids = sorted(ids)
    neighbors = {
        src: [dst for dst in ids if dst != src and are_linked(src, dst)] for src in ids
    }
    components: dict[int, int] = {}
    for root in ids:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbors[node]
    return {
        node_id: {
            "component_id": components[node_id],
            "n_links": len(neighbors[node_id]),
        }
        for node_id in ids
    }
