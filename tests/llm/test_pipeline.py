import random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from strikeline.workspace import store
from tests.llm.corpora import collect_by_id, table

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOC_IDS = range(60)
(
    NO_TEXT,
    NO_LETTER,
    MISLABELLED,
    COPY,
    SHARES_LINES,
    NEAR_COPY,
    CONTAMINATED,
    VERY_LONG,
) = range(100, 108)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a corpus of clean documents in two synthetic languages, plus edge cases that each target one stage."""
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")

    def make_line(lang, n_words=60):
        return " ".join(
            "".join(rng.choices({"aa": "abcdef", "zz": "uvwxyz"}[lang], k=5))
            for _ in range(n_words)
        )

    texts = {
        doc_id: (f"{make_line(lang)}\n{make_line(lang)}", lang)
        for doc_id, lang in zip(CLEAN_DOC_IDS, ["aa", "zz"] * 30)
    }
    benchmark_text = make_line("aa", 20)
    texts |= {
        NO_TEXT: (None, "aa"),
        NO_LETTER: ("123 456", None),
        MISLABELLED: (make_line("zz"), None),
        COPY: texts[0],
        SHARES_LINES: (f"{texts[1][0]}\nuvw xyz", "zz"),
        NEAR_COPY: (texts[2][0].replace("\n", " abc\nfed "), "aa"),
        CONTAMINATED: (f"{make_line('aa')} {benchmark_text.upper()}", "aa"),
        VERY_LONG: (make_line("aa", 30_000), "aa"),
    }
    rows = [
        (i, text, lang, ["web", "books", None][i % 3], text and len(text))
        for i, (text, lang) in texts.items()
    ]
    docs = table(spark, [*rows, rows[5], (None, *rows[6][1:])], DOC_SCHEMA)
    docs = docs.withColumns(
        {
            name: lit("extra")
            for name in ("score", "runs", "n_removed", "rest", "copies", "copy")
        }
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, data_dir):
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = {row.doc_id for row in docs.collect()}
    dropped_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name)
        docs_by_id = collect_by_id(docs)
        assert docs.dtypes == input_df.dtypes
        dropped_per_stage.append(remaining_ids - docs_by_id.keys())
        remaining_ids = docs_by_id.keys()
    assert dropped_per_stage == [
        {None, NO_TEXT, NO_LETTER},
        {COPY},
        {NEAR_COPY},
        {CONTAMINATED},
    ]
    assert docs_by_id[MISLABELLED]["lang"] == "zz"
    assert (docs_by_id[SHARES_LINES]["text"], docs_by_id[SHARES_LINES]["n_chars"]) == (
        "uvw xyz",
        7,
    )
    assert all(
        row[name] == "extra"
        for row in docs_by_id.values()
        for name in input_df.columns[5:]
    )

    mixed_pdf = corpus_pipeline.mix_to_weights(
        spark, docs.where(col("doc_id").isin(*CLEAN_DOC_IDS)), data_dir
    ).toPandas()
    assert mixed_pdf["source"].fillna("null").value_counts().to_dict() == pytest.approx(
        {"books": 37.5, "web": 15, "null": 7.5}, abs=0.5
    )
    assert all(
        sorted(copies) == list(range(1, len(copies) + 1))
        for _, copies in mixed_pdf.groupby("doc_id")["copy"]
    )


def test_line_dedup_removes_isolated_short_boilerplate_line(spark, tmp_path):
    # The boilerplate line is synthetic test data.
    texts = [
        *(f"before {i}\nShare this page\nafter {i}" for i in range(60)),
        "Share this page",
    ]
    docs = table(
        spark,
        [(i, text, "aa", "web", len(text)) for i, text in enumerate(texts)],
        DOC_SCHEMA,
    )
    actual = collect_by_id(
        corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    )
    expected = [texts[0], *(f"before {i}\nafter {i}" for i in range(1, 60))]
    assert {i: row["text"] for i, row in actual.items()} == dict(enumerate(expected))
    assert all(row["n_chars"] == len(row["text"]) for row in actual.values())


def test_language_filter_drops_all_documents_in_unlabelled_corpus(spark, tmp_path):
    docs = table(
        spark,
        [(1, "abc def", None, None, None), (2, None, None, None, None)],
        DOC_SCHEMA,
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert filtered_df.dtypes == docs.dtypes and filtered_df.isEmpty()


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    table(spark, [], DOC_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns[-1] == "copy" and mixed_df.isEmpty()
