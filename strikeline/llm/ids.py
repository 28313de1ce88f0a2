"""Null and duplicate id handling shared by all corpus operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, to_json


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the greatest by ``order_columns``.

    The id column is checked first to avoid shuffling full rows when there are no duplicates.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").count() == 0:
        return df
    row = struct("*")
    max_row = max_by(row, struct(*order_columns, to_json(row)))
    return df.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string, deduplicated by id."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string")),
        "doc_id",
        "text",
    )
