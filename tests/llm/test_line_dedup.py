import random

import pytest

from strikeline.llm import line_dedup, queries
from strikeline.llm.line_dedup import dedup_lines, find_repeated_line_runs
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
)


def get_nonblank_lines(text):
    return [
        line
        for line in (line.strip(" \t\v\f\r") for line in (text or "").split("\n"))
        if line
    ]


def brute_force_line_dedup(texts, min_lines, long_line_threshold):
    seen_runs, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = get_nonblank_lines(text)
        removed_indices = set()
        for start, line in enumerate(lines):
            for length in {
                min_lines,
                1 if len(line) >= long_line_threshold else min_lines,
            }:
                run = tuple(lines[start : start + length])
                if len(run) == length:
                    removed_indices |= (
                        set(range(start, start + length)) if run in seen_runs else set()
                    )
                    seen_runs.add(run)
        output_lines, line_index = [], -1
        for line in (text or "").split("\n"):
            line_index += bool(get_nonblank_lines(line))
            output_lines += [] if line_index in removed_indices else [line]
        results[doc_id] = {
            "text": text and "\n".join(output_lines),
            "n_removed": len(removed_indices),
        }
    return results


@pytest.mark.parametrize(("min_lines", "doublings"), [(2, 2), (3, 1), (1, 4)])
def test_dedup_matches_brute_force_and_runs_match_source_lines(
    spark, min_lines, doublings
):
    rng = random.Random(min_lines)
    line_pool = [*"abcd", " a\r", "", "  ", "a long line of text", "é" * 10, "é" * 9]

    def make_random_line():
        return rng.choice(line_pool) if rng.random() < 0.85 else f"once {rng.random()}"

    texts = [
        "\n".join(make_random_line() for _ in range(rng.randrange(14)))
        for _ in range(60)
    ]
    long_text = "\n".join(
        f"n{i}" if i % 50 > 5 else "abcdab"[i % 50] for i in range(20_000)
    )
    texts = dict(
        enumerate(
            [
                *texts,
                *texts[:5],
                *EDGE_CASE_TEXTS,
                "z\n" * 15,
                long_text,
                "y" * 200_000,
                "y" * 200_000,
            ]
        )
    )
    docs_df = documents(spark, texts, untidy=True)
    actual = collect_by_id(
        dedup_lines(docs_df, min_lines=min_lines, long_line=10, doublings=doublings)
    )

    expected = brute_force_line_dedup(texts, min_lines, 10)
    assert {
        i: {name: row[name] for name in ("text", "n_removed")}
        for i, row in actual.items()
    } == expected
    assert all(
        row[name] == "extra"
        for row in actual.values()
        for name in CONFLICTING_COLUMN_NAMES
    )
    lines_by_id = {doc_id: get_nonblank_lines(text) for doc_id, text in texts.items()}
    for doc_id, row in actual.items():
        for run in row["runs"]:
            source_pos, duplicate_pos = (run["source_doc_id"], run["source_line"]), (
                doc_id,
                run["line"],
            )
            source_lines, duplicate_lines = (
                lines_by_id[i][start : start + run["n_lines"]]
                for i, start in (source_pos, duplicate_pos)
            )
            assert (
                source_pos < duplicate_pos
                and source_lines == duplicate_lines
                and len(duplicate_lines) == run["n_lines"]
            )


def test_duplicate_run_is_reported_once_at_full_length(spark):
    shared_lines = [f"line {i}" for i in range(23)]
    lines_by_id = {
        4: ["start", *shared_lines, "x"],
        7: ["y", "other", *shared_lines, "y", "x"],
    }
    docs_df = documents(
        spark, {doc_id: "\n".join(lines) for doc_id, lines in lines_by_id.items()}
    )
    assert [
        tuple(run) for run in find_repeated_line_runs(docs_df, min_lines=2).collect()
    ] == [(7, 2, 23, 4, 1)]
    single_line_runs = [(7, 25, 1, 7, 0), (7, 26, 1, 4, 24)]
    assert sorted(map(tuple, find_repeated_line_runs(docs_df).collect())) == [
        (7, 2, 23, 4, 1),
        *single_line_runs,
    ]


def test_keeps_only_first_occurrence_of_short_line_between_unique_lines(
    spark, tmp_path
):
    # Synthetic boilerplate: one line appears in hundreds of documents, the other in only two.
    boilerplate_by_id = dict(enumerate(["Share this page"] * 300 + ["ok"] * 2))
    texts = {
        i: f"before {i}\n{line}\nafter {i}" for i, line in boilerplate_by_id.items()
    }
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {i: {"n_removed": 1, "text": f"before {i}\nafter {i}"} for i in texts}
    expected |= {
        first_id: {"n_removed": 0, "text": texts[first_id]} for first_id in (0, 300)
    }
    assert collect_by_id(queries.deduplicated_lines(spark, str(tmp_path))) == expected


def test_prefix_doubling_sorts_suffixes(spark):
    rng = random.Random(3)
    docs_df = documents(
        spark,
        {
            doc_id: "\n".join(rng.choices("ab", k=rng.randrange(1, 9)))
            for doc_id in range(30)
        },
    )
    rows = line_dedup._sort_suffixes(line_dedup._build_suffixes(docs_df, 2, 100), 2)[
        0
    ].collect()
    line_ids = {(row.doc_id, row.line): row.order[0] for row in rows}
    sorted_rows = sorted(rows, key=lambda row: row.order)
    suffixes = [
        [line_ids[row.doc_id, row.line + offset] for offset in range(row.remaining)]
        for row in sorted_rows
    ]
    assert suffixes == sorted(suffixes)


def test_empty_table(spark):
    docs_df = documents(spark, {})
    result_df = dedup_lines(docs_df)
    assert (
        result_df.columns == [*docs_df.columns, "runs", "n_removed"]
        and result_df.isEmpty()
    )
