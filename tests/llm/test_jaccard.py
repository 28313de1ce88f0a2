import random
from fractions import Fraction

import pytest

from strikeline.llm import jaccard
from strikeline.llm.jaccard import jaccard_join
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    blank_separated,
    collect_by_id,
    documents,
    apply_random_edits,
    compute_connected_components,
    lower_ascii,
    make_random_words,
)


def brute_force_jaccard_components(texts, shingle_words=5, threshold="0.75"):
    words = {
        doc_id: blank_separated(lower_ascii(text)) for doc_id, text in texts.items()
    }
    shingles = {
        i: {
            tuple(w[k : k + shingle_words])
            for k in range(max(len(w) - shingle_words + 1, min(len(w), 1)))
        }
        for i, w in words.items()
    }

    def are_linked(left_id, right_id):
        overlap = len(shingles[left_id] & shingles[right_id])
        return overlap > 0 and overlap >= Fraction(threshold) * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        )

    return {
        i: {"n_shingles": len(shingles[i])} | row
        for i, row in compute_connected_components(texts, are_linked).items()
    }


def test_duplicates_chains_ties_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    base_doc, chain_words, passage, long_doc, tie_doc = (
        make_random_words(rng, n) for n in (120, 300, 60, 30_000, 8)
    )
    word_lists = [
        apply_random_edits(rng, base_doc, rng.randrange(7)) for _ in range(70)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 60, 10)]
    word_lists += [
        make_random_words(rng, rng.randrange(80)) + passage for _ in range(25)
    ]
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 200),
        tie_doc,
        tie_doc[:7],
        tie_doc[:6],
        ["same"] * 5,
        ["same"] * 500,
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  Words",
        "two\nwords",
        "two words more",
        "É",
        "é",
    ]
    texts = dict(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    expected = brute_force_jaccard_components(texts)
    assert len({row["n_links"] for row in expected.values()}) > 10
    assert (
        collect_by_id(jaccard_join(documents(spark, texts, untidy=True), block_sets=16))
        == expected
    )


def test_finds_all_links_with_small_vocabulary_and_low_threshold(spark):
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(make_random_words(rng, rng.randrange(40), vocabulary=6))
        for doc_id in range(150)
    }
    result_df = jaccard_join(
        documents(spark, texts), shingle_words=2, threshold=0.55, block_sets=25
    )
    assert collect_by_id(result_df) == brute_force_jaccard_components(texts, 2, "0.55")


def test_templated_documents_differing_only_in_unique_words_are_joined_once(
    spark, monkeypatch
):
    """Check that documents with the same template and suffix length enter the join as a single shingle set.

    Documents with short suffixes link directly, while those with long suffixes connect only through the
    unmodified template. Variants of the second template never link to each other.
    """
    rng = random.Random(3)
    template = make_random_words(rng, 64)
    other_template = make_random_words(rng, 64)
    variants = [(template, 2), (template, 19), (template, 0), (other_template, 19)]
    texts = [
        " ".join(words + [f"{n}/{k}" for k in range(suffix_len)])
        for n, (words, suffix_len) in enumerate(variants * 40)
    ]
    texts = dict(enumerate(texts + texts[:6]))
    original_tiles = jaccard._tiles
    join_input_counts = []
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda sets_df, *args: join_input_counts.append(sets_df.count())
        or original_tiles(sets_df, *args),
    )
    assert collect_by_id(
        jaccard_join(documents(spark, texts))
    ) == brute_force_jaccard_components(texts)
    assert join_input_counts == [len(variants)]


def test_empty_table(spark):
    result_df = jaccard_join(documents(spark, {}))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
        and result_df.isEmpty()
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, {}), threshold=0)
