"""License detection using an exact set-similarity join of text blocks and templates. Spark SQL functions only.

Tokens are sorted by ascending corpus frequency. A block that meets the containment threshold must contain one
of the template's first few tokens (its prefix), so only those are used as join keys. Length and position filters
(Xiao et al., 2008) then prune pairs that cannot reach the threshold, and the remaining candidates are verified.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_size,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode_outer,
    flatten,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from strikeline.llm.ids import select_texts_by_id
from strikeline.llm.words import alphanumeric_words

MAX_TEMPLATE_WORDS = 100_000
INDEX_SCHEMA = "token string, template_place int, template array<string>, required int, label string, phrase array<string>"


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice. If ``phrase`` is set, all words must match consecutively and in order."""

    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return [
            word.decode()
            for word in re.findall(rb"[0-9a-z\x80-\xff]+", self.text.encode().lower())
        ]


# Exact phrases that name a license, followed by the standard wording of common license notices.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license", phrase=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", phrase=True),
    LicenseTemplate("agpl", "under the GNU Affero General Public License"),
    LicenseTemplate(
        "apache-2",
        "Apache License; you may not use this file except in compliance with the License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    LicenseTemplate("cc0", "CC0 Universal Public Domain Dedication"),
    LicenseTemplate("gpl", "under the GNU General Public License"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    LicenseTemplate("lgpl", "under the GNU Lesser General Public License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    *,
    containment: float = 0.9,
    block_words: int = 48,
) -> DataFrame:
    """Label each document with the templates for which at least one block meets the ``containment`` threshold.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Blocks of
    ``block_words`` overlap by half, so any passage of half that size fits within one block. LGPL and AGPL
    notices contain every word of the GPL template, so they also get the GPL label.

    Returns ``doc_id``, ``n_words``, ``labels`` (distinct and sorted), ``score`` (the highest containment among
    the matches, or 0), ``matches`` (block ``start``, ``label``, ``containment``) and ``phrases`` (``start``
    and ``label`` of every phrase occurrence). Word offsets are zero-based.

    Null or blank texts have no words or labels, and long texts are never truncated. The threshold is inclusive.
    Null and duplicate ids follow the package's rules; other columns are ignored. Templates are broadcast, and
    rejected if their total length exceeds ``MAX_TEMPLATE_WORDS``.
    """
    stride = block_words // 2
    lengths = [len(template.words) for template in templates]
    if (
        not 0 < containment <= 1
        or not lengths
        or min(lengths) < 1
        or max(lengths) > stride
    ):
        raise ValueError(
            "Containment must lie in (0, 1], and each template needs from one word to half a block."
        )
    if sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates may have {MAX_TEMPLATE_WORDS} words in all. Scan for them in several runs."
        )
    tokenized_docs = select_texts_by_id(docs).select(
        "doc_id", alphanumeric_words(col("text")).alias("words")
    )
    token_order = _sort_tokens_by_frequency(
        tokenized_docs, {word for template in templates for word in template.words}
    )
    prefix_index = _build_prefix_index(templates, token_order, containment)
    blocks = _build_candidate_blocks(
        tokenized_docs,
        stride,
        token_order,
        sorted({entry["token"] for entry in prefix_index}),
    )

    length_filter = size("tokens") >= col("required")
    position_filter = size("tokens") - col("place") >= col("required")
    is_first_shared_token = ~arrays_overlap(
        F.slice("template", 1, col("template_place")), "tokens"
    )
    prefixes = broadcast(
        docs.sparkSession.createDataFrame(
            pa.Table.from_pylist(prefix_index), INDEX_SCHEMA
        )
    )
    probes = blocks.select("*", posexplode_outer("tokens").alias("place", "probe"))
    join_condition = (
        (col("probe") == col("token"))
        & length_filter
        & position_filter
        & is_first_shared_token
    )
    candidates = probes.join(prefixes, join_condition, "left")

    overlap = array_size(array_intersect("template", "tokens"))
    phrase_starts = when(col("phrase").isNotNull(), _find_phrase_starts(stride))
    is_match = (overlap >= col("required")) & coalesce(
        array_size(phrase_starts) > 0, lit(True)
    )
    match = when(
        is_match,
        struct("start", "label", (overlap / size("template")).alias("containment")),
    )
    phrase_hits = transform(
        phrase_starts,
        lambda offset: struct((col("start") + offset).alias("start"), "label"),
    )
    by_doc = candidates.select(
        "doc_id", "n_words", match.alias("match"), phrase_hits.alias("places")
    ).groupBy("doc_id", "n_words")
    by_doc = by_doc.agg(
        collect_set("match").alias("matches"),
        flatten(collect_list("places")).alias("phrases"),
    )
    return by_doc.select(
        "doc_id",
        "n_words",
        sort_array(array_distinct("matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
        sort_array("matches").alias("matches"),
        sort_array("phrases").alias("phrases"),
    )


def _sort_tokens_by_frequency(
    tokenized_docs: DataFrame, vocabulary: set[str]
) -> list[str]:
    """Sort template tokens by ascending corpus frequency. Other tokens cannot contribute to an overlap."""
    tokens = tokenized_docs.select(explode_outer("words").alias("token")).filter(
        col("token").isin(*vocabulary)
    )
    counts = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], token_order: list[str], containment: float
) -> list[dict]:
    """Build an inverted index with one entry per template and prefix token."""
    ranks = {token: rank for rank, token in enumerate(token_order)}
    entries = []
    for template in dict.fromkeys(templates):
        tokens = sorted(set(template.words), key=ranks.get)
        min_overlap = (
            len(tokens)
            if template.phrase
            else math.ceil(round(containment * len(tokens), 9))
        )
        metadata = {
            "template": tokens,
            "required": min_overlap,
            "label": template.label,
        }
        metadata["phrase"] = template.words if template.phrase else None
        prefix = tokens[: len(tokens) - min_overlap + 1]
        entries += [
            {"token": token, "template_place": position} | metadata
            for position, token in enumerate(prefix)
        ]
    return entries


def _build_candidate_blocks(
    tokenized_docs: DataFrame,
    stride: int,
    token_order: list[str],
    prefix_tokens: list[str],
) -> DataFrame:
    """Return blocks containing a prefix token, with sorted ``tokens``. Each document's first block is always kept."""
    starts = sequence(lit(0), size("words"), lit(stride))
    block_array = transform(
        starts, lambda start: F.slice("words", start + 1, 2 * stride)
    )
    blocks = tokenized_docs.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        block_array.alias("blocks"),
    )
    blocks = blocks.select(
        "doc_id", "n_words", posexplode_outer("blocks").alias("number", "block")
    )
    has_prefix_token = exists("block", lambda word: word.isin(*prefix_tokens))
    return blocks.filter((col("number") == 0) | has_prefix_token).withColumns(
        {
            "start": col("number").cast("long") * stride,
            "tokens": array_intersect(lit(token_order), "block"),
        }
    )


def _find_phrase_starts(stride: int) -> Column:
    """Return phrase start offsets in the first half of the block. The next block covers the second half."""
    offsets = sequence(lit(0), lit(stride - 1))
    return F.filter(
        offsets,
        lambda offset: F.slice("block", offset + 1, size("phrase")) == col("phrase"),
    )
