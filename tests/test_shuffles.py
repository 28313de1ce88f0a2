"""Tests that jobs minimize shuffle count and width, and keep task size bounded as the input grows."""

import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from strikeline.books import scenarios
from strikeline.catalog import get_all_queries
from strikeline.jobs import backfill, corrections, refresh, versions
from strikeline.operators.chains import chain_depth
from strikeline.operators.quotes import chain_hash, parse_quotes
from strikeline.operators.skew import IDS_PER_SALT_BUCKET
from strikeline.sources import parquet
from strikeline.streaming import jobs
from tests.made_up import (
    CORRECTION_ARROW_SCHEMA,
    TRADE_DATE,
    QUOTE_ARROW_SCHEMA,
    make_correction,
    make_flat_market,
    make_df,
    quote,
)


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def writes(monkeypatch, plan_of):
    """Capture the query plan of each Parquet write, in order, keyed by output directory name."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans[Path(path).name].append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def get_shuffle_partition_counts(plan, column):
    """Return the partition count of each shuffle whose input includes ``column``."""
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .* (\d+)\), [A-Z_]+,", plan
    )
    return [
        int(partitions)
        for columns, partitions in exchanges
        if re.search(rf"\b{column}#", columns)
    ]


def test_store_shuffles_once_and_merge_does_not_shuffle_unchanged_quotes(
    spark, sample, tmp_path, writes
):
    path = str(tmp_path / "quotes")
    corrections.store_quotes(sample.raw("option_quotes"), path)
    corrections.merge_corrections(
        sample.raw("quote_corrections"), path, str(tmp_path / "set_aside")
    )
    store_plan, *_, merge_plan = writes["quotes"]
    assert len(get_shuffle_partition_counts(store_plan, "mid")) == 1
    plan_above_join, broadcast_join, _ = merge_plan.partition(
        "BroadcastHashJoin LeftAnti"
    )
    assert broadcast_join and "Exchange" not in plan_above_join


def test_batched_merges_apply_all_corrections_and_compact_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corrections, "CORRECTIONS_PER_STEP", 1)
    monkeypatch.setattr(parquet, "SMALL_FILES_PER_PARTITION", 1)
    low_id_quotes = [quote(quote_id=n) for n in range(4)]
    high_id_quote = quote(quote_id=5 * corrections.IDS_PER_RANGE)
    path = str(tmp_path / "quotes")
    corrections.store_quotes(
        make_df(spark, [*low_id_quotes, high_id_quote], QUOTE_ARROW_SCHEMA), path
    )
    for quotes_to_correct in (
        [low_id_quotes[0], high_id_quote],
        [low_id_quotes[1]],
        [low_id_quotes[2]],
    ):
        corrections_df = make_df(
            spark,
            [make_correction(row, mid="1") for row in quotes_to_correct],
            CORRECTION_ARROW_SCHEMA,
        )
        merged_df = corrections.merge_corrections(
            corrections_df, path, str(tmp_path / "set_aside")
        )
    assert [row.mid for row in merged_df.orderBy("quote_id").collect()] == [
        "1",
        "1",
        "1",
        "7.64",
        "1",
    ]
    assert len(list(Path(path).glob("id_range=0/*.parquet"))) == 1


def test_backfill_does_not_shuffle_priced_rows(sample, tmp_path, writes):
    backfill.backfill_analytics(*sample.market(raw_quotes=True), str(tmp_path))
    assert {
        (
            len(get_shuffle_partition_counts(plan, "mid")),
            len(get_shuffle_partition_counts(plan, "gamma")),
        )
        for plan in writes["analytics"]
    } == {(1, 0)}


def test_chain_distinct_counts_are_correct_across_salt_buckets(spark):
    strikes = ("95", "95.0", "0", "-0.0", None, "100")
    rows = [
        quote(quote_id=n * IDS_PER_SALT_BUCKET, strike=strike)
        for n, strike in enumerate(strikes)
    ]
    (depth,) = chain_depth(
        parse_quotes(make_df(spark, rows * 2, QUOTE_ARROW_SCHEMA)),
        *make_flat_market(spark),
    ).collect()
    assert (depth.chain_size, depth.quote_count, depth.strike_count) == (12, 6, 3)


def test_credit_spread_screen_scans_quotes_once(spark, sample_dir, plan_of):
    spreads_df = get_all_queries()["credit_spread_screen"](spark, sample_dir)
    spreads_df.toArrow()
    assert (
        plan_of(spreads_df).partition("== Initial Plan ==")[0].count("Scan parquet")
        == 1
    )


def test_versions_are_numbered_and_written_in_one_shuffle(sample, tmp_path, writes):
    versions.load_versions(
        sample.raw("option_quotes"),
        sample.raw("quote_corrections"),
        str(tmp_path / "history"),
    )
    assert [
        len(get_shuffle_partition_counts(plan, "mid")) for plan in writes["history"]
    ] == [1]


def test_restatement_does_not_shuffle_unchanged_chains(sample, tmp_path, writes):
    (quotes_df, *market_dfs), path = sample.market(raw_quotes=True), str(
        tmp_path / "vols"
    )
    refresh.store_implied_vols(quotes_df, *market_dfs, path)
    refresh.restate_corrected_chains(
        quotes_df, sample.raw("quote_corrections"), *market_dfs, path
    )
    plan_above_join, broadcast_join, _ = writes["vols"][-1].partition(
        "BroadcastHashJoin LeftAnti"
    )
    assert broadcast_join and "Exchange" not in plan_above_join


def test_chain_hash_matches_for_raw_and_parsed_quotes(history):
    raw_df = history.raw("option_quotes")
    parsed_df = parse_quotes(raw_df.withColumn("raw_hash", chain_hash(raw_df))).dropna(
        subset=["trade_dt", "exp_dt"]
    )
    assert parsed_df.select(
        chain_hash(parsed_df) == parsed_df.raw_hash
    ).distinct().collect() == [(True,)]


def test_streamed_quotes_are_priced_after_last_shuffle(sample, tmp_path, writes):
    jobs.quote_analytics(sample, str(tmp_path)).awaitTermination()
    (plan,) = writes["priced"]
    assert get_shuffle_partition_counts(
        plan, "mid"
    ) and not get_shuffle_partition_counts(plan, "gamma")


def test_day_with_few_lots_is_repriced_in_one_task(spark, settings):
    symbol_expr = "string(id % 50) AS symbol"
    lots_df = spark.range(2000).selectExpr(
        "id AS position_id",
        symbol_expr,
        f"DATE '{TRADE_DATE}' + int(id DIV 50) AS as_of",
    )
    returns_df = spark.range(150).selectExpr(
        symbol_expr,
        f"DATE '{TRADE_DATE}' - int(id DIV 50) AS scenario",
        "0.1D AS log_return",
    )
    with settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        joined_rows = (
            scenarios._join_historical_returns(lots_df, returns_df)
            .select(spark_partition_id(), "as_of", "scenario")
            .collect()
        )
    assert len(joined_rows) == 2000 * 3 and len(set(joined_rows)) == 40 * 3


def test_var_backtest_partition_count_scales_with_repricings(
    spark, history_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(scenarios, "REPRICINGS_PER_TASK", 10)
    assert (
        max(
            get_shuffle_partition_counts(
                plan_of(get_all_queries()["var_backtest"](spark, history_dir)),
                "scenario",
            )
        )
        > 100
    )
