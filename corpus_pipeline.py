"""Five-stage pipeline that builds a training mix from raw documents. Part of ``strikeline.llm``.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the
input columns, regardless of their names. Rows with a null ``doc_id`` are dropped, duplicate ids are resolved by
keeping the maximum text value, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, sequence, struct, when

from strikeline.llm.decontamination import find_contamination
from strikeline.llm.ids import deduplicate_by_id
from strikeline.llm.jaccard import jaccard_join
from strikeline.llm.language import fit_languages, identify_language
from strikeline.llm.line_dedup import dedup_lines
from strikeline.llm.mixing import mix_sources
from strikeline.llm.queries import SOURCE_WEIGHTS
from strikeline.operators.skew import broadcast_if_small
from strikeline.sources.tables import Tables
from strikeline.workspace import store

# Accept a predicted language only if it is more likely than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on the existing labels, relabel all documents, and keep confident predictions.

    Documents with no letters are dropped. Documents with a null label are classified like any other. If no
    document has a label, there are no known languages and the result is empty.
    """
    classified = identify_language(_pack_metadata(docs), fit_languages(docs)).filter(
        col("score") > MIN_LANGUAGE_SCORE
    )
    return _unpack_metadata(
        classified.withColumn("rest", col("rest").withField("lang", col("lang_pred"))),
        docs,
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank as a result."""
    is_unchanged = col("n_removed") == 0
    deduped = dedup_lines(_pack_metadata(docs)).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    n_chars = when(is_unchanged, col("rest.n_chars")).otherwise(length("text"))
    return _unpack_metadata(
        deduped.withColumn("rest", col("rest").withField("n_chars", n_chars)), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return _exclude_docs(docs, jaccard_join(docs).filter("doc_id > component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with benchmark items."""
    return _exclude_docs(
        docs,
        find_contamination(docs, Tables(spark, data_dir).raw("benchmark")).filter(
            "contaminated"
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to the source weights, returning one row per copy, numbered from 1 in ``copy``."""
    copy_counts = store(
        mix_sources(docs, SOURCE_WEIGHTS)
        .filter("copies > 0")
        .select("doc_id", "copies"),
        "mix",
    )
    mixed = _pack_metadata(docs).join(broadcast_if_small(copy_counts), "doc_id")
    return _unpack_metadata(
        mixed.withColumn("copy", explode(sequence(lit(1), "copies"))),
        docs.drop("copy"),
        "copy",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage and reading it back."""
    docs = Tables(spark, sf_dir).raw("documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and pack all columns but ``text`` into a struct so operators cannot overwrite them."""
    metadata = struct("*").dropFields("text").alias("rest")
    return deduplicate_by_id(docs, "doc_id", "text", "source").select(
        "doc_id", "text", metadata
    )


def _unpack_metadata(
    packed: DataFrame, template: DataFrame, *extra_cols: str
) -> DataFrame:
    columns = (
        col(name) if name == "text" else col("rest")[name].alias(name)
        for name in template.columns
    )
    return packed.select(*columns, *extra_cols)


def _exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    excluded_ids = broadcast_if_small(store(excluded.select("doc_id"), "dropped"))
    return _unpack_metadata(
        _pack_metadata(docs).join(excluded_ids, "doc_id", "anti"), docs
    )
