import random

import pytest

from strikeline.llm.licenses import LICENSE_TEMPLATES, LicenseTemplate, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    alphanumeric,
    collect_by_id,
    documents,
    apply_random_edits,
    make_random_words,
)


def brute_force_license_matches(text, templates, containment):
    words, matches, phrases = alphanumeric(text), set(), []
    for template in templates:
        template_words = alphanumeric(template.text)
        if template.phrase:
            starts = [
                start
                for start in range(len(words))
                if words[start : start + len(template_words)] == template_words
            ]
            phrases += [(start, template.label) for start in starts]
            matches |= {(start - start % 24, template.label, 1.0) for start in starts}
        else:
            scores = {
                s: len(set(template_words) & set(words[s : s + 48]))
                / len(set(template_words))
                for s in range(0, len(words), 24)
            }
            matches |= {
                (start, template.label, score)
                for start, score in scores.items()
                if score >= containment
            }
    max_score = max((score for *_, score in matches), default=0.0)
    return (
        len(words),
        sorted({label for _, label, _ in matches}),
        max_score,
        sorted(matches),
        sorted(phrases),
    )


@pytest.mark.parametrize("containment", [0.9, 0.5])
def test_matches_and_phrases_equal_brute_force(spark, containment):
    rng = random.Random(1)
    templates = [*LICENSE_TEMPLATES, LicenseTemplate("echo", "né né né", phrase=True)]
    word_lists = [
        make_random_words(rng, rng.randrange(60))
        + apply_random_edits(rng, template.text.split(), n_edits)
        + make_random_words(rng, rng.randrange(30))
        for template in templates
        for n_edits in (0, 0, 1, 2)
    ]
    word_lists += [
        make_random_words(rng, prefix_len) + ["under", "the", "MIT", "license"]
        for prefix_len in range(19, 26)
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        "license MIT the under",
        "CC BY-NC, cc_by_nc; né né né né NÉ né né",
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                " ".join(make_random_words(rng, 100_000))
                + " Apache License (Version 2.0)",
            ]
        )
    )
    actual = collect_by_id(
        scan_licenses(
            documents(spark, texts, untidy=True), templates, containment=containment
        )
    )
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        row |= {
            name: [tuple(entry.values()) for entry in row[name]]
            for name in ("matches", "phrases")
        }
        assert tuple(row.values()) == brute_force_license_matches(
            texts[doc_id], templates, containment
        )


def test_empty_table(spark):
    result_df = scan_licenses(documents(spark, {}))
    assert (
        result_df.columns
        == ["doc_id", "n_words", "labels", "score", "matches", "phrases"]
        and result_df.isEmpty()
    )


def test_rejects_template_longer_than_half_a_block(spark):
    with pytest.raises(ValueError, match="half a block"):
        scan_licenses(documents(spark, {}), block_words=10)
