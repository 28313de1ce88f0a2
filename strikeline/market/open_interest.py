"""Open interest analytics. Net exposures assume dealers are long calls and short puts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lag,
    lit,
    min_by,
    when,
)

from strikeline.keys import EXPIRY_KEY, SYMBOL_DAY_KEY
from strikeline.operators.valuation import with_measures
from strikeline.workspace import materialize

_SIGNED_OI_EXPR = "IF(opt_type = 'C', open_int, -open_int)"
_CALL_OI_EXPR = "sum(IF(opt_type = 'C', open_int, 0))"
_PUT_OI_EXPR = "sum(IF(opt_type = 'C', 0, open_int))"

# Payouts within this tolerance are treated as equal.
PAYOUT_TOLERANCE = 0.001
# Net gamma must exceed this magnitude to count as positive or negative.
MIN_GAMMA = 0.000001
# Subintervals per refinement pass. Together they narrow a 1% bracket to locate the root within 1e-6 times spot.
REFINEMENTS = (18, 18, 18)


def exposure_by_strike(analytics: DataFrame) -> DataFrame:
    """Aggregate delta, gamma, vanna and charm exposure by symbol, day and strike across all expiries."""
    positions = with_measures(
        analytics.filter("open_int > 0"), ["delta", "gamma", "vanna", "charm"]
    )
    exposures = positions.groupBy(*SYMBOL_DAY_KEY, "strike").agg(
        expr(_CALL_OI_EXPR).alias("call_open_int"),
        expr(_PUT_OI_EXPR).alias("put_open_int"),
        expr("sum(open_int * delta)").alias("delta_exposure"),
        expr(f"sum({_SIGNED_OI_EXPR} * gamma * spot * spot / 100)").alias(
            "gamma_exposure"
        ),
        expr(f"sum({_SIGNED_OI_EXPR} * vanna)").alias("vanna_exposure"),
        expr(f"sum({_SIGNED_OI_EXPR} * charm)").alias("charm_exposure"),
    )
    strike_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("strike")
    return exposures.withColumn(
        "running_gamma", F.sum("gamma_exposure").over(strike_window)
    )


def gamma_flip_level(
    analytics: DataFrame, lowest_pct: int = 80, highest_pct: int = 120
) -> DataFrame:
    """Compute each symbol's net gamma at spot and the nearest underlying price at which it changes sign.

    Net gamma is evaluated at each whole percent of spot, then on successively finer grids within the selected
    bracket. Positions are never collected: each pass joins the bracket to them on the expiry key and aggregates.
    """
    open_contracts = analytics.filter("open_int > 0").withColumn(
        "undly_price", col("spot")
    )
    spot_measures = with_measures(
        open_contracts, ["_d1", "_total_vol", "_yield_discount", "_shares"]
    )
    peak_expr = f"{_SIGNED_OI_EXPR} * _yield_discount * _shares / spot / _total_vol / sqrt(2 * pi()) AS peak"
    positions = materialize(
        spot_measures.selectExpr(*EXPIRY_KEY, "spot", peak_expr, "_d1", "_total_vol")
    )
    expiries = collect_set("exp_dt").alias("exp_dt")

    percents = range(lowest_pct, highest_pct + 1)
    curve = array(*(_net_gamma(f"{percent / 100}D") for percent in percents)).alias(
        "curve"
    )
    daily_gamma = positions.groupBy(*SYMBOL_DAY_KEY, "spot").agg(
        _net_gamma("1D").alias("net_gamma"), curve, expiries
    )
    brackets_by_distance = ", ".join(
        map(str, sorted(percents[:-1], key=lambda percent: abs(percent + 0.5 - 100)))
    )
    endpoints = f"curve[p - {lowest_pct}], curve[p - {lowest_pct} + 1]"
    sign_changes = f"filter(array({brackets_by_distance}), p -> least({endpoints}) < -{MIN_GAMMA} AND greatest({endpoints}) > {MIN_GAMMA})"
    result_cols = (*SYMBOL_DAY_KEY, "spot", "net_gamma", "bracket_pct")
    daily_gamma = daily_gamma.withColumn(
        "bracket_pct", expr(f"get({sign_changes}, 0)")
    ).withColumn("low", col("bracket_pct") / 100)

    step = 0.01
    for n_intervals in REFINEMENTS:
        step /= n_intervals
        curve = array(
            *(_net_gamma(f"(low + {i * step}D)") for i in range(n_intervals + 1))
        ).alias("curve")
        bracketed_positions = daily_gamma.withColumn("exp_dt", explode("exp_dt")).join(
            positions.drop("spot"), list(EXPIRY_KEY)
        )
        crossing_pos = expr(
            "array_position(transform(curve, gamma -> gamma > 0), curve[0] <= 0)"
        )
        daily_gamma = bracketed_positions.groupBy(*result_cols, "low").agg(
            curve, expiries
        )
        interval_idx = when(crossing_pos > 0, crossing_pos - 2).otherwise(
            _nearest_end_segment(n_intervals)
        )
        daily_gamma = daily_gamma.withColumn("low", col("low") + step * interval_idx)
    return daily_gamma.select(
        *result_cols, ((col("low") + step / 2) * col("spot")).alias("flip_price")
    )


def _net_gamma(spot_ratio: str) -> Column:
    """Aggregate net gamma at an underlying price of spot times the SQL expression ``spot_ratio``."""
    return expr(
        f"sum(peak * exp(-0.5D * pow(_d1 + ln({spot_ratio}) / _total_vol, 2)) / {spot_ratio})"
    )


def _nearest_end_segment(n_intervals: int) -> Column:
    """Select the first or last interval of ``curve`` when rounding hides a zero crossing near that endpoint."""
    return expr(f"IF(abs(curve[0]) < abs(curve[{n_intervals}]), 0, {n_intervals - 1})")


def max_pain(closing_quotes: DataFrame, multiplier: int = 100) -> DataFrame:
    """Find the strike that minimizes the payout of each expiry's open options. The input must include ``spot``.

    Between adjacent strikes, the payout changes by the strike gap times the in-the-money open interest,
    so running sums give the payout at every strike without a self-join.
    """
    oi_by_strike = (
        closing_quotes.filter("open_int > 0")
        .groupBy(*EXPIRY_KEY, "spot", "strike")
        .agg(expr(_CALL_OI_EXPR).alias("calls"), expr(_PUT_OI_EXPR).alias("puts"))
    )
    strike_window = Window.partitionBy(*EXPIRY_KEY).orderBy("strike")
    running_window = strike_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = strike_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    strike_gap = coalesce(col("strike") - lag("strike").over(strike_window), lit(0.0))
    payout_changes = oi_by_strike.withColumns(
        {
            "calls_rise": strike_gap
            * (F.sum("calls").over(running_window) - col("calls")),
            "puts_fall": strike_gap
            * (
                F.sum("puts").over(full_window)
                - F.sum("puts").over(running_window)
                + col("puts")
            ),
            "total_open_int": expr("sum(calls + puts)").over(full_window),
        }
    )
    put_payout = F.sum("puts_fall").over(full_window) - F.sum("puts_fall").over(
        running_window
    )
    payouts = payout_changes.withColumn(
        "payout", multiplier * (F.sum("calls_rise").over(running_window) + put_payout)
    )
    return (
        payouts.withColumn("excess", col("payout") - F.min("payout").over(full_window))
        .filter(col("excess") <= PAYOUT_TOLERANCE)
        .groupBy(*EXPIRY_KEY, "total_open_int")
        .agg(
            F.min("strike").alias("max_pain_strike"),
            min_by("payout", "strike").alias("payout"),
            F.max("spot").alias("spot"),
        )
    )
