import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from strikeline.llm import words as splitting
from strikeline.llm.ids import deduplicate_by_id
from strikeline.llm.links import LinkCounter, connected_components
from strikeline.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    alphanumeric_words,
    iter_chunks,
)
from strikeline.operators.skew import join_skewed
from strikeline.workspace import SHUFFLE_CLEANUP_CONF_KEY, store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    alphanumeric,
    blank_separated,
    collect_by_id,
    compute_connected_components,
    table,
)

TEXTS = st.lists(
    st.none() | st.text("aAb1É.\x00 \n\x0b\u00a0", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokens_match_regex_and_shingle_hashes_match_only_when_equal(texts):
    array = pa.array(["sliced off", *texts], pa.string())[1:]
    for tokens, tokenize in (
        (TokenizedTexts(array), blank_separated),
        (TokenizedTexts(array, NON_ALPHANUMERIC, True), alphanumeric),
    ):
        expected = [word for text in texts for word in tokenize(text)]
        token_indices = np.arange(len(expected))
        assert tokens.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert tokens.excerpts(token_indices, token_indices + 1).to_pylist() == expected
        text_indices, positions, hashes = tokens.shingles(2)
        shingles = [
            tuple(tokenize(texts[t])[p : p + 2])
            for t, p in zip(text_indices, positions, strict=True)
        ]
        assert (
            len(set(shingles))
            == len(set(hashes))
            == len(set(zip(shingles, hashes, strict=True)))
        )


def test_long_words_are_hashed_without_truncation():
    stem = "a" * 5000
    assert (
        len(
            set(TokenizedTexts(pa.array([f"{stem}b {stem}c b{stem} {stem}b"])).hashes())
        )
        == 3
    )


def test_chunking_does_not_split_rows(monkeypatch):
    monkeypatch.setattr(splitting, "CHUNK_BYTES", 10)
    texts = ["abc", None, "x" * 100, "", "defghijkl", "mn"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})])
    ]
    assert len(chunks) > 2 and sum(chunks, []) == texts


def test_native_tokenizer_matches_regex(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "It's CC BY-NC_4.0", "İstanbul, ÀB"]))
    docs_df = table(spark, texts.items(), "doc_id long, text string")
    actual = collect_by_id(
        docs_df.select("doc_id", alphanumeric_words(col("text")).alias("words"))
    )
    assert actual == {
        doc_id: {"words": alphanumeric(text)} for doc_id, text in texts.items()
    }


@given(
    st.sets(
        st.tuples(st.integers(0, 15), st.integers(0, 15)).filter(
            lambda pair: pair[0] < pair[1]
        ),
        min_size=1,
    )
)
@settings(deadline=None)
def test_link_counter_tracks_link_counts_and_components(pairs):
    counter = LinkCounter(np.arange(16), np.ones(16, np.int64))
    for batch in np.array_split(np.array(list(pairs)), 2):
        counter.add(*batch.T)
    expected = compute_connected_components(
        {node for pair in pairs for node in pair},
        lambda a, b: (min(a, b), max(a, b)) in pairs,
    )
    actual = {
        row["id"]: {"component_id": row["root"], "n_links": row["links"]}
        for row in counter.table().to_pylist()
    }
    assert actual == expected


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-5, 35), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 700)),
        (100, 100),
    ]
    actual = collect_by_id(
        connected_components(spark.createDataFrame(edges, "id long, root long"))
    )
    assert actual == {
        node: {"component_id": -5 if node < 100 else 100}
        for edge in edges
        for node in edge
    }


def test_skew_join_spreads_hot_key_across_partitions(spark, settings):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    counts_df = store(skewed_df.groupBy("key").count().where("key % 2 = 0"), "counts")
    with settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        joined_pdf = (
            join_skewed(skewed_df, counts_df, ["key"], ["id"], "left")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert sorted(joined_pdf["id"]) == list(range(30_000))
    assert joined_pdf["count"].notna().equals(joined_pdf["key"] % 2 == 0)
    assert joined_pdf["task"].value_counts().max() < 30_000 / 4


def test_store_writes_to_checkpoint_dir_and_restores_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in store(spark.range(3), "some").inputFiles()
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY) == original_value


def test_deduplicate_by_id_keeps_max_content_value(spark):
    docs_df = table(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")],
        "doc_id long, text string",
    )
    deduplicated_df = deduplicate_by_id(docs_df, "doc_id", "text")
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_id(deduplicated_df.select("doc_id", "text")) == {
        1: {"text": "b"},
        2: {"text": None},
    }
