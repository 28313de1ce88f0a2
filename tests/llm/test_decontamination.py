import math
import random

import pytest

from strikeline.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    alphanumeric,
    collect_by_id,
    documents,
    apply_random_edits,
    make_random_words,
    table,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, containment, shingle_words):
    words = alphanumeric(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = alphanumeric(item)
        length = min(len(item), 13)
        width = min(length, shingle_words)
        for window in (
            item[offset : offset + length]
            for offset in range(len(item) - length + 1)
            if item
        ):
            for start in (
                start
                for start in range(len(words) - length + 1)
                if set(window) & set(words[start : start + length])
            ):
                shingle_matches = [
                    words[start + k : start + k + width] == window[k : k + width]
                    for k in range(length - width + 1)
                ]
                if sum(shingle_matches) >= math.ceil(
                    containment * len(shingle_matches)
                ):
                    hit_positions.update(range(start, start + length))
                    item_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(("containment", "shingle_words"), [(1.0, 5), (0.75, 2)])
def test_hits_match_brute_force(spark, containment, shingle_words):
    rng = random.Random(1)
    words_a = [f"a{i}" for i in range(20)]
    words_b = [f"b{i}" for i in range(15)]
    items = [
        (9, words_a),
        (10, words_a[5:] + words_b),
        (10, ["Short", "Ünï", "item"]),
        (11, ["solo"]),
        (None, ["no", "id"]),
    ]
    items = [
        (item_id, " ".join(words))
        for item_id, words in [*items, items[0], (12, ["ha"] * 14)]
    ] + [(13, None), (14, "?")]
    word_lists = [
        make_random_words(rng, rng.randrange(9))
        + apply_random_edits(rng, words_a + words_b, rng.randrange(4))
        for _ in range(20)
    ]
    word_lists += [
        words_a[:12],
        words_a[3:16],
        words_a[8:],
        ["ha"] * 12,
        ["ha"] * 40,
        make_random_words(rng, 5000) + words_b,
    ]
    word_lists += [
        make_random_words(rng, 19) + ["solo"],
        make_random_words(rng, 20) + ["solo"],
    ]
    texts = dict(
        enumerate(
            [
                *map(" ".join, word_lists),
                *EDGE_CASE_TEXTS,
                "SHORT-Ünï, item!",
                "short ünï item",
                "no id solo solo",
            ]
        )
    )
    benchmark_df = table(spark, items, ITEM_SCHEMA)
    options = {"containment": containment, "shingle_words": shingle_words}
    actual = collect_by_id(
        find_contamination(
            documents(spark, texts, untidy=True), benchmark_df, **options
        )
    )
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        row["spans"] = [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ]
        assert tuple(row.values()) == brute_force_contamination(
            texts[doc_id], items, containment, shingle_words
        )


def test_empty_tables(spark):
    expected_row = {
        "n_words": 2,
        "n_hit": 0,
        "spans": [],
        "item_ids": [],
        "contaminated": False,
    }
    assert collect_by_id(
        find_contamination(
            documents(spark, {1: "some text"}), table(spark, [], ITEM_SCHEMA)
        )
    ) == {1: expected_row}
    assert find_contamination(
        documents(spark, {}), table(spark, [(1, "some text")], ITEM_SCHEMA)
    ).isEmpty()
