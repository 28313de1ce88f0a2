"""Full revaluation of books under shocks. Lots are repriced and pre-aggregated in one stage, before any shuffle."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    date_add,
    explode,
    expr,
    lead,
    lit,
    struct,
    year,
)

from strikeline.books.positions import with_repricing_gain
from strikeline.history.volatility import with_returns
from strikeline.keys import BOOK_DAY_KEY
from strikeline.operators.frames import with_formulas
from strikeline.operators.running import as_of
from strikeline.operators.sizing import small_tasks, task_count
from strikeline.operators.skew import (
    ROWS_PER_SALT_BUCKET,
    salt_from_id,
    salted_lookup_join,
    join_skewed,
    get_shuffle_partitions,
)
from strikeline.operators.valuation import MIN_VOL
from strikeline.workspace import materialize

SPOT_SHOCKS_PCT = (-20, -10, -5, 0, 5, 10, 20)
VOL_SHOCKS_PTS = (-5, 0, 5, 10)
LOOKBACK_DAYS = 365
# Value at risk (VaR) is breached in one out of this many scenarios.
SCENARIOS_PER_BREACH = 20
CENT = 0.01
REPRICINGS_PER_TASK = 2**21
PARTITIONS_PER_TASK = 4


def stress_grid(
    valued_lots: DataFrame,
    spot_shocks: Sequence[int] = SPOT_SHOCKS_PCT,
    vol_shocks: Sequence[int] = VOL_SHOCKS_PTS,
) -> DataFrame:
    """Compute each book's P&L per shock pair, by full revaluation and by second-order Greek approximation."""
    grid = (
        valued_lots.filter("valid")
        .withColumn("spot_shock_pct", explode(lit(list(spot_shocks))))
        .withColumn("vol_shock_pts", explode(lit(list(vol_shocks))))
    )
    shocked = with_formulas(
        grid,
        {
            "spot_move": "mark_spot * spot_shock_pct / 100",
            "shocked_vol": f"greatest(vol + vol_shock_pts / 100, {MIN_VOL}D)",
            "vol_move": "shocked_vol - vol",
            "predicted": """delta * spot_move + gamma * spot_move * spot_move / 2
                            + 100 * vol_move * (vega + vanna * spot_move + vomma * vol_move / 2)""",
        },
    )
    return (
        with_repricing_gain(shocked, spot="mark_spot + spot_move", vol="shocked_vol")
        .groupBy(*BOOK_DAY_KEY, "spot_shock_pct", "vol_shock_pts")
        .agg(F.sum("gain").alias("full_pnl"), F.sum("predicted").alias("greek_pnl"))
    )


def historical_var(valued_lots: DataFrame, spots: DataFrame) -> DataFrame:
    """Compute each book's 95% VaR and expected shortfall from the past year's daily returns.

    A scenario is a date on which any symbol has a return. A lot is repriced only for dates on which its
    own symbol has a return; scenarios that do not affect a book are padded with zero losses at the end.
    """
    return _compute_value_at_risk(
        valued_lots.filter("valid"), _materialize_returns(spots)
    )


def var_backtest(valued_lots: DataFrame, spots: DataFrame) -> DataFrame:
    """Backtest each VaR estimate against the loss on the same lots from their next price move.

    Each lot uses its symbol's return from the last spot on or before ``as_of`` to the next spot, regardless of the
    gap; ``next_dt`` is the latest such date in the book. Lots missing either spot are counted but not priced, and
    ``breach`` is null for a book with no priced lots. For a well-calibrated model, the cumulative ``breach_rate``
    converges to about 5%.
    """
    lots = valued_lots.filter("valid")
    prices = _materialize_returns(spots)
    symbol_window = Window.partitionBy("symbol").orderBy("trade_dt")
    lead_cols = {
        "next_dt": lead("trade_dt").over(symbol_window),
        "log_return": lead("log_return").over(symbol_window),
    }
    next_returns = prices.withColumns(lead_cols).select(
        "symbol", "trade_dt", *lead_cols
    )

    def with_next_return(lookup_keys: DataFrame) -> DataFrame:
        return as_of(
            lookup_keys, next_returns, ["symbol"], asked_on="as_of", known_on="trade_dt"
        )

    lots_with_returns = salted_lookup_join(
        lots, ("symbol", "as_of"), "position_id", with_next_return, "left"
    )
    outcomes = (
        _reprice_scenarios(lots_with_returns)
        .groupBy(*BOOK_DAY_KEY)
        .agg(
            F.max("next_dt").alias("next_dt"),
            F.count("next_dt").alias("priced_count"),
            expr("count_if(next_dt IS NULL)").alias("unpriced_count"),
            (0 - F.sum("gain")).alias("next_loss"),
        )
    )
    backtest = outcomes.join(
        _compute_value_at_risk(lots, prices).select(*BOOK_DAY_KEY, "var95"),
        list(BOOK_DAY_KEY),
    )
    backtest = backtest.withColumn("breach", col("next_loss") > col("var95") + CENT)
    cumulative_window = Window.partitionBy("book_id").orderBy("as_of")
    return backtest.withColumn(
        "breach_rate", expr("avg(int(breach))").over(cumulative_window)
    )


def _materialize_returns(spots: DataFrame) -> DataFrame:
    """Materialize returns using small partitions, because deriving spots sorts each partition of the quote feed."""
    with small_tasks(spots):
        return materialize(with_returns(spots))


def _compute_value_at_risk(lots: DataFrame, prices: DataFrame) -> DataFrame:
    returns = prices.dropna(subset="log_return").selectExpr(
        "symbol", "trade_dt AS scenario", "log_return"
    )
    losses = (
        _reprice_scenarios(_join_historical_returns(lots, returns))
        .groupBy(*BOOK_DAY_KEY, "scenario")
        .agg((0 - F.sum("gain")).alias("loss"))
        .groupBy(*BOOK_DAY_KEY)
        .agg(collect_list("loss").alias("losses"))
    )
    book_losses = losses.join(_count_scenarios(returns), "as_of")
    losses_desc = "sort_array(concat(losses, array_repeat(0D, int(scenario_count) - size(losses))), false)"
    tail_losses = expr(
        f"slice({losses_desc}, 1, int(ceil(scenario_count / {SCENARIOS_PER_BREACH})))"
    )
    return book_losses.withColumn("worst", tail_losses).selectExpr(
        *BOOK_DAY_KEY,
        "scenario_count",
        "element_at(worst, -1) AS var95",
        "aggregate(worst, 0D, (total, loss) -> total + loss) / size(worst) AS shortfall95",
    )


def _count_scenarios(returns: DataFrame) -> DataFrame:
    """Count the scenario dates in the lookback window of each ``as_of`` date."""
    scenario_counts = (
        returns.select("scenario")
        .distinct()
        .selectExpr("scenario", f"explode(sequence(0, {LOOKBACK_DAYS - 1})) AS age")
        .groupBy(date_add("scenario", "age").alias("as_of"))
        .agg(F.count("*").alias("scenario_count"))
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of symbols or books.
    return broadcast(scenario_counts)


def _join_historical_returns(lots: DataFrame, returns: DataFrame) -> DataFrame:
    """Left-join each lot to its symbol's returns in the lookback window, one row per scenario (nulls if none).

    Lots are joined to one array of returns per symbol and day, salted according to the lot count. The arrays are
    exploded only after repartitioning by day, so each task aggregates losses for a few days rather than all of them.
    """
    # A one-year lookback spans at most two calendar years, so the year can serve as an equi-join key.
    keyed_returns = returns.withColumn(
        "_year", expr("explode(array(year(scenario), year(scenario) + 1))")
    )
    returns_by_year = keyed_returns.groupBy("symbol", "_year").agg(
        collect_list(struct("scenario", "log_return")).alias("_moves")
    )
    symbol_days = (
        lots.groupBy("symbol", "as_of", year("as_of").alias("_year"))
        .count()
        .join(returns_by_year, ["symbol", "_year"])
    )
    lookback_expr = f"filter(_moves, move -> datediff(as_of, move.scenario) BETWEEN 0 AND {LOOKBACK_DAYS - 1}) AS _moves"
    lookbacks = materialize(
        symbol_days.selectExpr("symbol", "as_of", "count", lookback_expr).select(
            "symbol", "as_of", "count", "_moves.scenario", "_moves.log_return"
        )
    )
    daily_repricings = lookbacks.groupBy("as_of").agg(
        expr("sum(count * greatest(size(scenario), 1))").alias("repricings")
    )
    total_repricings, max_daily_repricings = (
        count or 1
        for count in daily_repricings.agg(
            F.sum("repricings"), F.max("repricings")
        ).first()
    )
    num_tasks = max(
        task_count(lots.sparkSession, total_repricings, REPRICINGS_PER_TASK),
        get_shuffle_partitions(lots),
    )
    salt = salt_from_id(
        "position_id",
        ceil(PARTITIONS_PER_TASK * num_tasks * max_daily_repricings / total_repricings),
        ROWS_PER_SALT_BUCKET,
    )
    joined = join_skewed(
        lots,
        lookbacks.drop("count"),
        ["symbol", "as_of"],
        ["position_id"],
        "left",
        lookbacks,
        num_tasks,
    )
    return joined.repartition(num_tasks, "as_of", salt).selectExpr(
        "* EXCEPT (scenario, log_return)",
        "inline_outer(arrays_zip(scenario, log_return)) AS (scenario, log_return)",
    )


def _reprice_scenarios(lots_with_returns: DataFrame) -> DataFrame:
    return with_repricing_gain(
        lots_with_returns, spot="mark_spot * exp(log_return)", vol="vol"
    )
