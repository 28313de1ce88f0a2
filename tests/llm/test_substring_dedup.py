import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strikeline.llm.fm_index import FMIndex
from strikeline.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    blank_separated,
    collect_by_id,
    documents,
    apply_random_edits,
    make_random_words,
)


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("abc", min_size=1, max_size=40)),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None)
def test_matching_statistics_returns_longest_matches_in_lower_id_documents(segments):
    doc_ids, texts = zip(*segments, strict=True)
    symbols = np.array([ord(letter) - 96 for text in texts for letter in text])
    sequences = symbols, np.array([len(text) for text in texts]), np.array(doc_ids)
    expected = [
        sum(
            any(
                text[start : end + 1] in other_text
                for other_id, other_text in segments
                if other_id < doc_id
            )
            for end in range(start, len(text))
        )
        for doc_id, text in segments
        for start in range(len(text))
    ]
    assert FMIndex(*sequences).matching_statistics(*sequences).tolist() == expected


def assert_matches_brute_force(actual, texts, window_size):
    assert actual.keys() == texts.keys()
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words, row = blank_separated(text), actual[doc_id]
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        seen.update(windows)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert [
            index
            for span in row["spans"]
            for index in range(span["start"], span["end"])
        ] == sorted(removed)
        assert blank_separated(row["text"]) == [
            word for index, word in enumerate(words) if index not in removed
        ]
        assert removed or row["text"] == text


@pytest.mark.parametrize("shard_words", [400_000, 1500])
def test_shared_passages_duplicates_and_edge_cases_match_brute_force(
    spark, shard_words
):
    rng = random.Random(1)
    base_doc, passage, long_doc, repeated_block = (
        make_random_words(rng, n) for n in (400, 70, 12_000, 60)
    )
    word_lists = [
        apply_random_edits(rng, base_doc, rng.randrange(8)) for _ in range(25)
    ]
    word_lists += [
        make_random_words(rng, rng.randrange(60))
        + passage[: rng.randrange(45, 71)]
        + make_random_words(rng, 20)
        for _ in range(40)
    ]
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 30),
        repeated_block * 2,
        passage[:49],
        passage[:50],
        ["la"] * 700,
        ["la"] * 51,
        ["La"] * 51,
    ]
    texts = [
        "".join(word + rng.choice(["  ", "\n", "\t", " ", " "]) for word in words)
        for words in word_lists
    ]
    texts = dict(
        zip(
            rng.sample(range(-20, 200), len(texts) + len(EDGE_CASE_TEXTS)),
            [*texts, *EDGE_CASE_TEXTS],
            strict=True,
        )
    )
    result_df = dedup_substrings(
        documents(spark, texts, untidy=True), shard_words=shard_words
    )
    assert_matches_brute_force(collect_by_id(result_df), texts, 50)


def test_small_vocabulary_matches_brute_force(spark):
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(rng.choices(["é\u00a0", "b\x1c"], k=rng.randrange(60)))
        for doc_id in range(60)
    }
    assert_matches_brute_force(
        collect_by_id(
            dedup_substrings(documents(spark, texts), window_words=11, shard_words=300)
        ),
        texts,
        11,
    )


def test_empty_table(spark):
    result_df = dedup_substrings(documents(spark, {}))
    assert (
        result_df.columns == ["doc_id", "text", "n_words", "n_removed", "spans"]
        and result_df.isEmpty()
    )
