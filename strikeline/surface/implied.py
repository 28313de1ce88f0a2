"""Model-free implied measures per expiry: forward price, interest rate, variance and distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    median,
    sort_array,
    sqrt,
    struct,
)

from strikeline.functions.numeric import interpolate
from strikeline.kernels.arrow import apply_array_kernel
from strikeline.kernels.slopes import median_slope
from strikeline.keys import EXPIRY_KEY, SYMBOL_DAY_KEY
from strikeline.operators.frames import prevent_filter_pushdown, with_formulas
from strikeline.operators.strikes import pair_calls_and_puts
from strikeline.operators.valuation import with_measures


def implied_forward(analytics: DataFrame) -> DataFrame:
    """Compute each expiry's forward price and dividend yield from put-call parity, as medians across strikes."""
    pairs_df = with_formulas(
        pair_calls_and_puts(
            analytics, ["mid"], from_call=("spot", "dte", "rf_rate", "div_rate")
        ),
        {
            "forward_price": "strike + (call_mid - put_mid) * exp(rf_rate * (dte / 365))",
            "implied_yield": "rf_rate - ln(forward_price / spot) / (dte / 365)",
        },
    )
    return (
        pairs_df.filter("forward_price > 0")
        .groupBy(*EXPIRY_KEY)
        .agg(
            count("*").alias("pair_count"),
            F.max("spot").alias("spot"),
            *(
                median(name).alias(name)
                for name in ("forward_price", "implied_yield", "div_rate")
            ),
        )
    )


def box_spread_rate(closing_quotes: DataFrame) -> DataFrame:
    """Compute each expiry's implied interest rate from the median discount factor of all box spreads.

    A box's discount factor is the slope of put minus call between its two strikes, so the median over all boxes
    is a Theil-Sen slope. It is computed from one point per strike, without materializing the boxes as rows.
    """
    point = struct("strike", col("put_mid") - col("call_mid"))
    points_df = (
        pair_calls_and_puts(
            closing_quotes.filter("dte > 0").repartition(*EXPIRY_KEY),
            ["mid"],
            from_call=["dte"],
        )
        .groupBy(*EXPIRY_KEY, "dte")
        .agg(
            count("*").alias("strike_count"),
            sort_array(collect_list(point)).alias("points"),
        )
        .filter("strike_count >= 2")
    )
    factors_df = points_df.withColumn(
        "discount_factor", apply_array_kernel(median_slope, col("points"), "double")
    )
    rate = expr("-ln(discount_factor) * 365 / dte")
    return prevent_filter_pushdown(
        factors_df.drop("points"), "discount_factor"
    ).withColumn("box_rate", rate)


def model_free_vol(smiles: DataFrame) -> DataFrame:
    """Compute each expiry's variance-swap volatility, replicated from its full strip of out-of-the-money options."""
    strike_window = Window.partitionBy(*EXPIRY_KEY).orderBy("strike")
    prev_strike = lag("strike").over(strike_window)
    next_strike = lead("strike").over(strike_window)
    strike = col("strike")
    strips_df = (
        smiles.withColumn(
            "width",
            coalesce(
                (next_strike - prev_strike) / 2,
                next_strike - strike,
                strike - prev_strike,
            ),
        )
        .groupBy(*EXPIRY_KEY, "dte")
        .agg(
            count("*").alias("point_count"),
            expr("count_if(opt_type = 'C')").alias("calls"),
            expr("sum(width * mid / strike / strike)").alias("strip"),
            expr("max(rf_rate) * (dte / 365)").alias("interest"),
            expr("(max(rf_rate) - max(div_rate)) * (dte / 365)").alias("carry"),
        )
    )
    return strips_df.filter("calls > 0 AND calls < point_count").selectExpr(
        *EXPIRY_KEY,
        "dte",
        "point_count",
        "2 / (dte / 365) * (exp(interest) * strip + carry - expm1(carry)) AS fair_variance",
        "IF(fair_variance < 0, NULL, sqrt(fair_variance)) AS model_free_vol",
    )


def volatility_index(smiles: DataFrame, tenor_days: int = 30) -> DataFrame:
    """Compute a daily index per symbol: the constant-maturity model-free volatility, in percentage points.

    Total variance is interpolated between the two expiries that bracket ``tenor_days``. Unlike at-the-money
    volatility, the index also prices the wings. Dates whose expiries do not bracket the tenor are omitted.
    """
    variance = (
        interpolate("dte", "fair_variance * dte", at=str(tenor_days)) / tenor_days
    )
    index_df = (
        model_free_vol(smiles)
        .filter("fair_variance >= 0")
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            expr(f"max(IF(dte <= {tenor_days}, exp_dt, NULL))").alias("near_exp_dt"),
            expr(f"min(IF(dte >= {tenor_days}, exp_dt, NULL))").alias("next_exp_dt"),
            (100 * sqrt(variance)).alias("index_level"),
        )
    )
    return index_df.dropna(subset="index_level")


def implied_distribution(analytics: DataFrame) -> DataFrame:
    """Compute the risk-neutral distribution of the price at expiry from the slope and curvature of put prices.

    Uses the method of Breeden and Litzenberger (1978). No smoothing is applied, so noisy prices can produce
    negative densities.
    """
    strike_window = Window.partitionBy(*EXPIRY_KEY).orderBy("strike")
    puts_df = with_measures(
        analytics.filter("opt_type = 'P'"), ["dual_delta"]
    ).withColumns(
        {f"low_{name}": lag(name).over(strike_window) for name in ("strike", "mid")}
        | {f"high_{name}": lead(name).over(strike_window) for name in ("strike", "mid")}
        | {"growth": expr("exp(rf_rate * dte / 365)")}
    )
    return puts_df.dropna(subset=["low_strike", "high_strike"]).selectExpr(
        *EXPIRY_KEY,
        "strike",
        "growth * (high_mid - low_mid) / (high_strike - low_strike) AS prob_below",
        """2 * growth * ((high_mid - mid) / (high_strike - strike) - (mid - low_mid) / (strike - low_strike))
           / (high_strike - low_strike) AS density""",
        "growth * dual_delta / (pos_size * multiplier) AS model_prob_below",
    )
