"""Tests for scalability on large clusters: query plans, data skew and shared storage."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from strikeline.books import scenarios
from strikeline.catalog import get_all_queries
from strikeline.history import peers
from strikeline.history.peers import vol_correlation_peers
from strikeline.operators.chains import prepare_quotes
from strikeline.operators.closing import closing_quotes, solve_closing_quotes, with_spot
from strikeline.operators.quantiles import exact_quantiles
from strikeline.operators.quotes import filter_by_trade_dates, parse_quotes
from strikeline.operators.skew import (
    BROADCAST_BYTES,
    broadcast_if_small,
    join_on_keys,
    salted_join,
)
from strikeline.sources.database import get_session_database
from strikeline.sources.parquet import write_partitioned
from strikeline.surface.term_structure import constant_maturity_vol
from strikeline.workspace import materialize, new_scratch_path, get_checkpoint_dir
from tests.comparison import assert_same_rows
from tests.made_up import TRADE_DATE, make_flat_market, make_df, quote

NUM_ROWS = 300_000


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_query_plan


def make_single_chain_df(spark, quote_id):
    """Build quotes for a single chain, materialized so the optimizer cannot constant-fold the join keys."""
    literal_columns = {name: lit(value) for name, value in quote().items()}
    return parse_quotes(
        materialize(
            spark.range(0, NUM_ROWS, numPartitions=8).withColumns(
                literal_columns | {"quote_id": quote_id}
            )
        )
    )


def max_partition_fraction(df):
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "id")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == NUM_ROWS
    return partition_sizes.max() / NUM_ROWS


@pytest.mark.parametrize(
    "name",
    ["closing_quotes", "closing_analytics", "max_pain"]
    + ["vol_surface_grid", "calendar_arbitrage", "smile_fit", "svi_calibration"],
)
def test_closing_quote_queries_scan_quotes_once(spark, sample_dir, plan_of, name):
    result_df = get_all_queries()[name](spark, sample_dir)
    result_df.toArrow()
    plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    scan_count = len(re.findall(r"FileScan parquet \[quote_id", plan))
    reads_checkpoint = "ExistingRDD" in plan
    assert scan_count + reads_checkpoint == 1 and "SinglePartition" not in plan


def test_solved_closing_quotes_are_shuffled_only_once(spark, sample_dir, plan_of):
    plan = plan_of(get_all_queries()["smile_fit"](spark, sample_dir), "formatted")
    assert (
        sum(
            "iv#" in columns
            for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        )
        == 1
    )


def test_skewed_symbol_day_is_partitioned_by_expiry(spark, settings):
    column_exprs = {
        "exp_dt": f"date_add(DATE '{TRADE_DATE}', int(id % 200) + 1)",
        "strike": "double(id DIV 200 + 1)",
        "undly_price": "id % 7 + 97D",
    }
    quotes_df = parse_quotes(
        make_single_chain_df(spark, col("id")).withColumns(
            {name: expr(sql) for name, sql in column_exprs.items()}
        )
    )
    with settings({"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_fraction(
                with_spot(closing_quotes(quotes_df, ["id"])).where("spot = 100")
            )
            < 0.25
        )
        assert (
            max_partition_fraction(
                solve_closing_quotes(quotes_df, *make_flat_market(spark), ["id"]).where(
                    "spot = 100"
                )
            )
            < 0.25
        )


def test_repricing_distributes_skewed_symbol_lots_across_partitions(spark, settings):
    lots_df = materialize(
        spark.range(100_000).selectExpr(
            "id AS position_id", "'AAA' AS symbol", f"DATE '{TRADE_DATE}' AS as_of"
        )
    )
    returns_df = spark.range(3).selectExpr(
        "'AAA' AS symbol",
        f"DATE '{TRADE_DATE}' - int(id) AS scenario",
        "0.1D AS log_return",
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(shuffle_join_conf | {"spark.sql.shuffle.partitions": "64"}):
        assert (
            max_partition_fraction(
                scenarios._join_historical_returns(
                    lots_df, returns_df
                ).withColumnRenamed("position_id", "id")
            )
            < 1 / 16
        )


def test_trade_date_filter_is_pushed_down_to_every_scan(
    spark, sample, tmp_path, plan_of
):
    raw_df, rates_df, dividends_df = sample.market(raw_quotes=True)
    plan = plan_of(
        prepare_quotes(
            parse_quotes(filter_by_trade_dates(raw_df, [TRADE_DATE])),
            rates_df,
            dividends_df,
        ),
        "formatted",
    )
    assert plan.count("EqualTo(trade_dt,20200102)") == 2

    write_partitioned(sample.quotes(), str(tmp_path / "typed"), "trade_dt")
    prepared_df = prepare_quotes(
        spark.read.parquet(str(tmp_path / "typed")), rates_df, dividends_df
    )
    plan = plan_of(prepared_df.where(col("trade_dt") == TRADE_DATE), "formatted")
    assert len(re.findall(r"PartitionFilters: .*= 2020-01-02", plan)) == 2


def test_skewed_chain_is_distributed_without_aqe(spark, settings):
    with settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        assert (
            max_partition_fraction(
                prepare_quotes(
                    make_single_chain_df(spark, col("id")), *make_flat_market(spark)
                )
            )
            < 0.25
        )


def test_aqe_splits_partition_skewed_by_duplicate_quotes(spark, settings):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(skew_join_conf):
        assert (
            max_partition_fraction(
                prepare_quotes(
                    make_single_chain_df(spark, col("id") * 0), *make_flat_market(spark)
                )
            )
            < 0.25
        )


def test_salted_join_distributes_hot_key(spark, settings):
    skewed_df = spark.range(NUM_ROWS).selectExpr("id", "id * 0 AS key")
    lookup_df = spark.range(3).selectExpr("id AS key")
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "id")
        assert max_partition_fraction(joined_df) < 0.1
        assert joined_df.select(spark_partition_id()).distinct().count() > 32


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    id_expr = "explode(array(NULL, -5000, 0, 0, 5000, 1000000000000)) AS id"
    left_df = spark.range(4).selectExpr("nullif(id, 3) AS key", id_expr)
    right_df = spark.range(1).selectExpr(
        "posexplode(array(NULL, 1L, 2L, 2L, 9L)) AS (fact, key)"
    )
    salted_df = salted_join(left_df, right_df, ["key"], "id", how, ["key"])
    unsalted_df = join_on_keys(left_df, right_df, ["key"], how, ["key"])
    assert salted_df.columns == unsalted_df.columns and Counter(
        salted_df.collect()
    ) == Counter(unsalted_df.collect())


@pytest.mark.parametrize(
    ("row_bytes", "join"),
    [(8, "BroadcastHashJoin"), (BROADCAST_BYTES, "SortMergeJoin")],
)
def test_broadcasts_only_tables_within_size_threshold(spark, plan_of, row_bytes, join):
    joined_df = spark.range(5).join(
        broadcast_if_small(spark.range(2), row_bytes), "id", "anti"
    )
    assert join in plan_of(joined_df) and joined_df.count() == 3


def test_quantiles_are_exact_for_any_signs_ties_and_group_sizes(spark):
    rng = np.random.default_rng(2)
    groups = [
        np.array([3.0]),
        np.array([-1e300, 0.0, 5e-324]),
        rng.normal(size=4001),
        rng.integers(0, 3, 500) * 0.1,
    ]
    df = make_df(
        spark, [{"key": key, "x": x} for key, group in enumerate(groups) for x in group]
    )
    probabilities = {"lowest": 0.0, "median": 0.5, "high": 0.93, "highest": 1.0}
    quantile_rows = (
        exact_quantiles(df, ["key"], "x", probabilities).orderBy("key").collect()
    )
    for row, group in zip(quantile_rows, groups, strict=True):
        assert row[1:] == pytest.approx(
            (len(group), *np.quantile(group, list(probabilities.values())))
        )


def test_peers_are_independent_of_block_size(history):
    vols_df = materialize(constant_maturity_vol(history.smiles(), terms=[30]))
    assert_same_rows(
        vol_correlation_peers(vols_df, peers=2, symbols_per_block=2),
        vol_correlation_peers(vols_df, peers=2),
    )


def test_tiles_exclude_block_pairs_without_overlapping_periods(spark):
    series_df = spark.range(6).selectExpr(
        "string(id) AS symbol", "sequence(id % 3 * 10, id % 3 * 10 + 11) AS periods"
    )
    tiles = peers._tiles(series_df, min_shared=3, symbols_per_block=2).collect()
    assert len(tiles) == 6 and all(row.left == row.right for row in tiles)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_does_not_fall_back_to_local_storage():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    with pytest.raises(RuntimeError, match="spark.strikeline.database.url"):
        get_session_database(cluster_session)
