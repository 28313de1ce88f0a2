"""Queries that apply each corpus operator, with production settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from strikeline.llm.decontamination import find_contamination
from strikeline.llm.embedding_dedup import dedup_embeddings
from strikeline.llm.ids import deduplicate_by_id
from strikeline.llm.jaccard import jaccard_join
from strikeline.llm.language import fit_languages, identify_language
from strikeline.llm.licenses import scan_licenses
from strikeline.llm.line_dedup import dedup_lines
from strikeline.llm.mixing import mix_sources
from strikeline.llm.substring_dedup import dedup_substrings
from strikeline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    is_mostly_symbols,
)
from strikeline.llm.warc import fetch_pages, write_archive
from strikeline.sources.tables import Tables
from strikeline.workspace import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return jaccard_join(Tables(spark, data_dir).raw("documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, based on explicit rules or how many pages with its path template are junk."""
    return filter_urls(
        Tables(spark, data_dir).raw("pages"), URL_RULES, is_mostly_symbols(col("html"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = deduplicate_by_id(
        Tables(spark, data_dir).raw("documents").select("doc_id", "text", "lang"),
        "doc_id",
        "text",
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampled word count, cycling the weights 5, 2, 1 over the sources."""
    mix = mix_sources(Tables(spark, data_dir).raw("documents"), SOURCE_WEIGHTS)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document by exact phrase or similarity to a notice template."""
    return scan_licenses(Tables(spark, data_dir).raw("documents")).select(
        "doc_id",
        "n_words",
        _count("phrases").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    tables = Tables(spark, data_dir)
    return find_contamination(tables.raw("documents"), tables.raw("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and flag the one to keep in each group."""
    return dedup_embeddings(Tables(spark, data_dir).raw("embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    deduplicated = dedup_lines(
        Tables(spark, data_dir).raw("documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_removed", "text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document, and return word counts and a hash of the remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduplicated = dedup_substrings(Tables(spark, data_dir).raw("documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back through the capture index, and return each record's metadata."""
    pages = Tables(spark, data_dir).raw("pages")
    return fetch_pages(
        pages, write_archive(pages, new_scratch_path(spark, "web-archive"))
    ).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def _count(array_col: str) -> Column:
    return size(array_col).cast("long")
