import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, when

from strikeline.llm import language
from strikeline.llm.language import (
    SEGMENT_BYTES,
    count_phrases,
    fit_languages,
    identify_language,
)
from strikeline.llm.queries import document_languages
from tests.llm.corpora import collect_by_id, table

LABELLED_DOC_SCHEMA = "doc_id long, text string, lang string"


def greedy_phrases(text, reference_text):
    n_phrases, phrase = 0, None
    for char in text:
        if phrase is None or phrase + char not in reference_text:
            n_phrases, phrase = n_phrases + 1, ""
        phrase += char
    return n_phrases


@given(
    st.text("ab ", min_size=1, max_size=80),
    st.lists(st.text("abcB, ", max_size=700), min_size=1, max_size=4),
)
@settings(deadline=None)
def test_suffix_automaton_matches_greedy_longest_match_parsing(reference_text, texts):
    texts = [*texts, texts[0] * 40]
    edge_columns = zip(
        *language._build_suffix_automaton(reference_text.encode()), strict=True
    )
    model = pa.table(
        [[list(column)] for column in edge_columns], ["origins", "symbols", "targets"]
    )
    normalized_texts = [
        "".join(f"{word} " for word in text.lower().replace(",", " ").split())
        for text in texts
    ]
    segments_per_text = [
        [
            text[start : start + SEGMENT_BYTES]
            for start in range(0, len(text), SEGMENT_BYTES)
        ]
        for text in normalized_texts
    ]
    (actual,) = count_phrases(pa.array(texts), model)
    assert actual.tolist() == [
        sum(greedy_phrases(segment, reference_text) for segment in segments)
        for segments in segments_per_text
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    docs_df = sample.raw("documents")
    is_held_out = expr("crc32(string(doc_id)) % 4 = 2")
    docs_df.withColumn(
        "lang", when(is_held_out, "leaked").otherwise(docs_df.lang)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(predictions) == docs_df.filter(is_held_out).count()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.95 * len(
        predictions
    )
    assert all(row.lang_pred != "leaked" and 0 <= row.score <= 1 for row in predictions)


def test_handles_edge_cases_ties_and_language_change_in_long_text(spark):
    rng = random.Random(1)

    def make_random_text(alphabet, n_words):
        return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(n_words))

    ambiguous_text = make_random_text("xyz", 30)
    rows = [
        (1, make_random_text("abc", 3000), "aa"),
        (2, make_random_text("αβγ", 50), "el"),
        (3, ambiguous_text, "x2"),
        (4, ambiguous_text, "x1"),
    ]
    rows += [
        (5, None, "none"),
        (6, "123", "digits"),
        (7, make_random_text("abc", 9), None),
    ]
    model = fit_languages(
        table(spark, rows * 2, LABELLED_DOC_SCHEMA), sample_bytes=2048
    )
    assert {row.lang for row in model.filter("n_bytes <= 2048 + 8").collect()} == {
        "aa",
        "el",
        "x1",
        "x2",
    }

    mixed_text = f"{make_random_text('abc', 5000)} {make_random_text('αβγ', 100_000)}"
    cases = {
        None: "und",
        "": "und",
        "12 + 3 → ½": "und",
        make_random_text("ΑΒΓ", 9): "el",
        mixed_text: "el",
        ambiguous_text: "x1",
    }
    docs_df = table(
        spark, [(None, text, "aa") for text in cases] * 2, LABELLED_DOC_SCHEMA
    ).withColumn("score", lit("old"))
    predictions = identify_language(docs_df, model).collect()
    assert (
        len(predictions) == 2 * len(cases)
        and {row.text: row.lang_pred for row in predictions} == cases
    )
    assert {row.lang_pred: row.score for row in predictions} == {
        "und": 0,
        "el": pytest.approx(1),
        "x1": pytest.approx(0.5),
    }


def test_empty_tables_and_model_size_limit(spark, monkeypatch):
    empty_df = table(spark, [], LABELLED_DOC_SCHEMA)
    docs_df = table(spark, [(1, "text", None)], LABELLED_DOC_SCHEMA)
    model = fit_languages(empty_df)
    assert identify_language(empty_df, model).isEmpty()
    assert collect_by_id(
        identify_language(docs_df, model).select("doc_id", "lang_pred")
    ) == {1: {"lang_pred": "und"}}
    monkeypatch.setattr(language, "MAX_MODEL_EDGES", -1)
    with pytest.raises(ValueError, match="too large"):
        identify_language(docs_df, model)
