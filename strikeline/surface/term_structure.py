"""Volatility term structure. Interpolation in time is linear in total variance.

Each expiry is aggregated to one row within its existing partition, so closing quotes are not shuffled again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    map_from_arrays,
    sqrt,
    when,
)

from strikeline.functions.numeric import interpolate
from strikeline.keys import EXPIRY_KEY, SYMBOL_DAY_KEY
from strikeline.operators.closing import is_smile_point

STANDARD_TERMS = (30, 60, 90, 180, 360)
GRID_MONEYNESS = tuple(range(80, 121, 5))


def atm_iv(strike_col: str = "strike") -> Column:
    """Return an aggregate expression for a smile's at-the-money IV, null unless it has both a put and a call."""
    return when(
        F.min(strike_col) < F.max("spot"), interpolate(strike_col, "iv", at="spot")
    )


def iv_at_moneyness(percent: int) -> Column:
    """Return an aggregate expression for a smile's IV at ``percent`` of spot, null outside its strike range."""
    return interpolate("strike", "iv", at=f"spot * {percent} / 100")


def atm_term_structure(smiles_df: DataFrame) -> DataFrame:
    """Compute each expiry's at-the-money volatility and the forward volatility from the previous expiry."""
    expiries_df = (
        smiles_df.groupBy(*EXPIRY_KEY, "dte", "spot")
        .agg(atm_iv().alias("atm_iv"))
        .dropna(subset="atm_iv")
    )
    window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("exp_dt")
    variance = expr("atm_iv * atm_iv * dte")
    forward_variance = (variance - lag(variance).over(window)) / (
        col("dte") - lag("dte").over(window)
    )
    return expiries_df.withColumns(
        {
            "prev_exp_dt": lag("exp_dt").over(window),
            "forward_vol": when(forward_variance >= 0, sqrt(forward_variance)),
        }
    )


def compute_daily_vols(
    closing_df: DataFrame, terms: Sequence[int] = STANDARD_TERMS
) -> DataFrame:
    """Compute ``spot``, ``expiry_count`` and each term's at-the-money volatility ``iv<days>`` per symbol and day.

    Volatility is extrapolated flat before the first expiry and after the last. Days without an at-the-money
    volatility keep their spot and have null IVs, so jobs that need both series can get them in a single pass.
    """
    expiries_df = (
        closing_df.withColumn("smile_strike", when(is_smile_point(), col("strike")))
        .groupBy(*EXPIRY_KEY, "dte", "spot")
        .agg(atm_iv("smile_strike").alias("atm_iv"))
        .withColumn("dte", expr("nvl2(atm_iv, dte, NULL)"))
    )

    def interpolate_vol(days: int) -> Column:
        interpolated_vol = sqrt(
            interpolate("dte", "atm_iv * atm_iv * dte", at=str(days)) / days
        )
        has_exact_expiry = expr(f"bool_or(dte = {days})")
        return coalesce(
            when(~has_exact_expiry, interpolated_vol),
            expr(f"min_by(atm_iv, abs(dte - {days}))"),
        )

    return expiries_df.groupBy(*SYMBOL_DAY_KEY, "spot").agg(
        count("atm_iv").alias("expiry_count"),
        *(interpolate_vol(days).alias(f"iv{days}") for days in terms),
    )


def constant_maturity_vol(
    smiles_df: DataFrame, terms: Sequence[int] = STANDARD_TERMS
) -> DataFrame:
    """Return the rows of ``compute_daily_vols`` that have an at-the-money volatility."""
    return compute_daily_vols(smiles_df, terms).filter("expiry_count > 0")


def vol_surface_grid(
    smiles_df: DataFrame,
    terms: Sequence[int] = STANDARD_TERMS,
    moneyness: Sequence[int] = GRID_MONEYNESS,
) -> DataFrame:
    """Resample each surface onto a grid, first along strikes and then along time, without extrapolating."""
    moneyness_vols_df = (
        smiles_df.groupBy(*EXPIRY_KEY, "dte")
        .agg(array(*map(iv_at_moneyness, moneyness)).alias("vols"))
        .select(
            *SYMBOL_DAY_KEY,
            "dte",
            _explode_by_node(moneyness, "vols").alias("moneyness_pct", "vol"),
        )
        .dropna(subset="vol")
    )
    variances = array(
        *(interpolate("dte", "vol * vol * dte", at=str(days)) for days in terms)
    )
    return (
        moneyness_vols_df.groupBy(*SYMBOL_DAY_KEY, "moneyness_pct")
        .agg(variances.alias("variances"))
        .select(
            *SYMBOL_DAY_KEY,
            "moneyness_pct",
            _explode_by_node(terms, "variances").alias("tenor_days", "variance"),
        )
        .dropna(subset="variance")
        .selectExpr(
            *SYMBOL_DAY_KEY,
            "tenor_days",
            "moneyness_pct",
            "sqrt(variance / tenor_days) AS iv",
        )
    )


def _explode_by_node(nodes: Sequence[int], values_col: str) -> Column:
    return explode(map_from_arrays(lit(list(nodes)), values_col))
