"""Tests that streaming results are independent of arrival order, batch size, restarts and batch replays."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strikeline.definitions import load_definition
from strikeline.sources.parquet import replace_partitions
from strikeline.sources.tables import Tables
from strikeline.streaming import feeds, health, jobs, latest, matching, pricing
from tests.comparison import assert_same_rows, run_sql

# Job name -> (module that starts the job, function that reads its output).
RESULT_READERS = {
    "quote_analytics": (
        pricing,
        lambda spark, folder: pricing.priced_quotes_table(folder).read(spark),
    ),
    "deep_chains": (
        pricing,
        lambda spark, folder: pricing.released_quotes_table(folder).read(spark),
    ),
    "latest_quotes": (latest, latest.latest_quotes),
    "feed_health": (health, health.feed_health),
    "correction_match": (
        matching,
        lambda spark, folder: matching.matched_corrections_table(folder).read(spark),
    ),
}


def write_feed_batch(sample_dir, data_dir, batch_index):
    """Write a random third of each feed, so chains, duplicates and matching pairs are split across batches."""
    for table_name in ("option_quotes", "quote_corrections"):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        folder = data_dir / f"{table_name}.parquet"
        folder.mkdir(exist_ok=True)
        # Spark skips hidden files, so a running job never reads a partially written file.
        pq.write_table(
            table.take(
                np.random.default_rng(5).permutation(len(table))[batch_index::3]
            ),
            folder / ".upload",
        )
        (folder / ".upload").rename(folder / f"{batch_index}.parquet")


def start_and_crash_before_committing(stream, handle, folder, every):
    def process_batch_then_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        raise OSError("made-up failure")

    return feeds.start_job(stream, process_batch_then_fail, folder, every)


@pytest.mark.parametrize("name", jobs.STREAMS)
def test_stream_matches_batch_result_after_crash_and_restart(
    spark, sample_dir, tmp_path, monkeypatch, name
):
    for table_name in ("rate_curve", "dividend_yields"):
        shutil.copy(f"{sample_dir}/{table_name}.parquet", tmp_path)
    tables, folder, (module, read_result) = (
        Tables(spark, str(tmp_path)),
        str(tmp_path / "job"),
        RESULT_READERS[name],
    )

    write_feed_batch(sample_dir, tmp_path, 0)
    jobs.STREAMS[name](tables, folder).awaitTermination()

    write_feed_batch(sample_dir, tmp_path, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(module, "start_job", start_and_crash_before_committing)
        jobs.STREAMS[name](tables, folder).awaitTermination()

    write_feed_batch(sample_dir, tmp_path, 2)
    resumed_query = jobs.STREAMS[name](tables, folder)
    resumed_query.awaitTermination()

    assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
    assert_same_rows(
        read_result(spark, folder).drop("sent_dt"),
        run_sql(load_definition(f"stream_{name}"), sample_dir),
    )


@pytest.mark.parametrize("damaged", ["spare", "latest"])
def test_latest_quotes_recover_from_partial_partition_overwrite(
    spark, sample_dir, tmp_path, monkeypatch, damaged
):
    tables = Tables(spark, str(tmp_path))
    folder = str(tmp_path / "job")
    monkeypatch.setattr(latest, "BATCHES_PER_MERGE", 2)

    def simulate_partial_write(df, path, by):
        if not path.endswith(damaged):
            return replace_partitions(df, path, by)
        replace_partitions(df.filter("opt_type = 'C'"), path, by)
        raise OSError("made-up failure")

    write_feed_batch(sample_dir, tmp_path, 0)
    jobs.latest_quotes(tables, folder).awaitTermination()
    merged_files = set((tmp_path / "job").glob("*/exp_dt=*/*.parquet"))
    write_feed_batch(sample_dir, tmp_path, 1)
    jobs.latest_quotes(tables, folder).awaitTermination()
    assert set((tmp_path / "job").glob("*/exp_dt=*/*.parquet")) == merged_files
    write_feed_batch(sample_dir, tmp_path, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(latest, "replace_partitions", simulate_partial_write)
        jobs.latest_quotes(tables, folder).awaitTermination()
    jobs.latest_quotes(tables, folder).awaitTermination()
    assert_same_rows(
        latest.latest_quotes(spark, folder),
        run_sql(load_definition("stream_latest_quotes"), sample_dir),
    )


def test_small_batch_writes_counts_for_new_quotes_only(spark, sample_dir, tmp_path):
    tables = Tables(spark, str(tmp_path))
    folder = str(tmp_path / "job")
    write_feed_batch(sample_dir, tmp_path, 0)
    jobs.feed_health(tables, folder).awaitTermination()
    existing_files = set((tmp_path / "job" / "windows").rglob("*.parquet"))

    duplicate_quotes = pq.read_table(tmp_path / "option_quotes.parquet")[:2]
    small_batch = duplicate_quotes.set_column(
        0, "quote_id", [[duplicate_quotes["quote_id"][0].as_py(), -1]]
    )
    pq.write_table(small_batch, tmp_path / "option_quotes.parquet" / "small.parquet")
    jobs.feed_health(tables, folder).awaitTermination()
    (new_file,) = existing_files.symmetric_difference(
        (tmp_path / "job" / "windows").rglob("*.parquet")
    )
    assert pq.read_table(new_file)["quote_count"].to_pylist() == [1]


def test_running_job_picks_up_new_files(spark, sample_dir, tmp_path):
    folder = str(tmp_path / "job")
    write_feed_batch(sample_dir, tmp_path, 0)
    query = jobs.feed_health(Tables(spark, str(tmp_path)), folder, every="1 second")
    try:
        query.processAllAvailable()
        write_feed_batch(sample_dir, tmp_path, 1)
        write_feed_batch(sample_dir, tmp_path, 2)
        # Wait twice: the first call may return based on a file listing that started before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        health.feed_health(spark, folder),
        run_sql(load_definition("stream_feed_health"), sample_dir),
    )
