import random

import numpy as np
import pytest

from strikeline.llm.mixing import mix_sources
from tests.llm.corpora import collect_by_id, table

DOC_SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents from sources of 100, 60,000, 10,000, 0, 9,900 and 20,000 words, in code-point order of source name."""
    rng = random.Random(1)
    split_points = sorted(rng.sample(range(1, 9900), 150))
    sizes_by_source = {
        "Z": [40, 60],
        "a": [30_000, *range(1, 200), 10_100],
        "b": [10] * 1000,
        "c": [0],
        "é": np.diff([0, *split_points, 9900]).tolist(),
        None: [50, 150] * 100,
    }
    rows = [
        (source, "w\n" * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ] + [("a", None), (None, " ")]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return table(spark, [*rows, rows[0], (None, "a", "no id")], DOC_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, (5, 2, 1)).toPandas().fillna({"source": "null"})


def test_caps_targets_at_3x_source_size_and_redistributes_excess(mix):
    words_per_weight = (100_000 - 300 - 29_700) / 4
    expected = {
        "Z": 300,
        "a": 2 * words_per_weight,
        "b": words_per_weight,
        "c": 0,
        "é": 29_700,
        "null": words_per_weight,
    }
    assert mix.groupby("source")["target"].max().to_dict() == pytest.approx(expected)
    assert (
        mix.groupby("source")["size"]
        .sum()
        .equals(mix.groupby("source")["source_size"].max().rename("size"))
    )
    assert mix["doc_id"].is_unique and mix["doc_id"].notna().all()


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(mix):
    for _, group in mix[
        (mix["size"] > 0) & mix["source"].isin(["a", "b", "null"])
    ].groupby("source"):
        tilts = np.log(group["rate"]) / group["size"]
        assert tilts.min() == pytest.approx(tilts.max())
        assert (group["rate"] * group["size"]).sum() == pytest.approx(
            group["target"].max(), rel=1e-4
        )


def test_copy_counts_are_rounded_rates_and_approximate_targets(mix):
    assert ((mix["copies"] - mix["rate"]).abs() < 1).all() and mix["copies"].max() == 3
    assert (
        mix["taken"].equals(mix["copies"] * mix["size"])
        and not mix[mix["size"] == 0]["copies"].any()
    )
    for _, group in mix.groupby("source"):
        assert abs(group["taken"].sum() - group["target"].max()) <= min(
            group["size"].max(), 50
        )


def test_result_is_independent_of_partitioning(docs, mix, settings):
    with settings({"spark.sql.shuffle.partitions": "3"}):
        actual = collect_by_id(
            mix_sources(docs.repartition(5), (5, 2, 1)).select("doc_id", "taken")
        )
    assert actual == mix.set_index("doc_id")[["taken"]].to_dict("index")


def test_named_weights_with_capped_sampling_rate(spark):
    rows = [(size, "up", "w " * size) for size in (1, 2, 3, 5, 900)] + [
        (0, "unnamed", "w " * 1818)
    ]
    actual = collect_by_id(
        mix_sources(table(spark, rows, DOC_SCHEMA), {"up": 1, "absent": 5})
    )
    assert actual[0]["taken"] == 0 and actual[900]["rate"] == 3
    assert abs(sum(row["taken"] for row in actual.values()) - 2729) <= 1


def test_empty_table(spark):
    result_df = mix_sources(table(spark, [], DOC_SCHEMA), (5, 2, 1))
    assert result_df.columns[-1] == "taken" and result_df.isEmpty()
