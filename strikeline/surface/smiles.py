"""Skew metrics, interpolation and curve fitting for individual volatility smiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from strikeline.keys import CONTRACT_DAY_KEY, EXPIRY_KEY
from strikeline.operators.closing import is_smile_point
from strikeline.operators.frames import with_formulas
from strikeline.operators.strikes import with_nearest_knots
from strikeline.operators.valuation import with_measures
from strikeline.surface.term_structure import atm_iv

WING_DELTA = 25


def delta_skew(smiles_df: DataFrame) -> DataFrame:
    """Compute each smile's skew in the dealer quoting convention: the 25-delta risk reversal and butterfly."""
    wings_df = (
        with_measures(smiles_df, ["delta"])
        .groupBy(*EXPIRY_KEY)
        .agg(
            atm_iv().alias("atm_iv"),
            _wing_iv("C").alias("call_iv25"),
            _wing_iv("P").alias("put_iv25"),
        )
    )
    return with_formulas(
        wings_df.dropna(subset="atm_iv"),
        {
            "risk_reversal": "call_iv25 - put_iv25",
            "butterfly": "(call_iv25 + put_iv25) / 2 - atm_iv",
        },
    )


def _wing_iv(opt_type: str) -> Column:
    """Return an aggregate expression that interpolates implied volatility at ``WING_DELTA``.

    Delta need not be monotonic in strike. Ties are broken by the lower strike.
    """

    def build_nearest_point_sql(comparison_op: str) -> str:
        point_sql = f"struct(abs(abs(delta) - {WING_DELTA}) AS gap, strike, iv)"
        return f"min(IF(opt_type = '{opt_type}' AND abs(delta) {comparison_op} {WING_DELTA}, {point_sql}, NULL))"

    low = build_nearest_point_sql("<=")
    high = build_nearest_point_sql(">=")
    return expr(
        f"{low}.iv + ({high}.iv - {low}.iv) * coalesce(try_divide({low}.gap, {low}.gap + {high}.gap), 0)"
    )


def fill_missing_iv(closing_df: DataFrame) -> DataFrame:
    """Impute missing IVs for unexpired closing quotes from their expiry's smile, with flat extrapolation."""
    with_knots_df = with_nearest_knots(
        closing_df.filter("dte > 0"), EXPIRY_KEY, "strike", "iv", is_smile_point()
    )
    return with_knots_df.filter("iv IS NULL").selectExpr(
        "quote_id",
        *CONTRACT_DAY_KEY,
        """CASE WHEN below.x = strike THEN 'same_strike'
                WHEN on_curve IS NOT NULL THEN 'between'
                WHEN coalesce(below, above) IS NOT NULL THEN 'edge'
                ELSE 'none' END AS fill_kind""",
        "coalesce(on_curve, below.y, above.y) AS filled_iv",
    )


def smile_fit(smiles_df: DataFrame, min_points: int = 5) -> DataFrame:
    """Fit each smile's level, slope and curvature as a quadratic in log moneyness by vega-weighted least squares.

    The normal equations are solved in closed form from weighted central moments, which keeps them
    well conditioned when all strikes lie on one side of the spot.
    """
    window = Window.partitionBy(*EXPIRY_KEY)
    vega_sum = F.sum("vega").over(window)
    means = {
        f"mean_{name}": try_divide(expr(f"sum(vega * {name})").over(window), vega_sum)
        for name in ("x", "iv")
    }
    centred_df = (
        with_measures(smiles_df, ["vega"])
        .withColumn("x", expr("ln(strike / spot)"))
        .withColumns(means)
        .withColumns({"u": expr("x - mean_x"), "y": expr("iv - mean_iv")})
    )
    # Moment columns are named after their factors, e.g. "uuy" is the weighted mean of u * u * y.
    moments_df = centred_df.groupBy(*EXPIRY_KEY).agg(
        count("*").alias("point_count"),
        *(F.max(name).alias(name) for name in means),
        *(
            expr(f"try_divide(sum(vega * {' * '.join(factors)}), sum(vega))").alias(
                factors
            )
            for factors in ("uu", "uuu", "uuuu", "uy", "uuy", "yy")
        ),
    )
    fit_formulas = {
        "lean": "try_divide(uuu, uu)",
        "iv_curvature": "try_divide(uuy - lean * uy, uuuu - lean * uuu - uu * uu)",
        "central_slope": "try_divide(uy, uu) - lean * iv_curvature",
        "iv_slope": "central_slope - 2 * iv_curvature * mean_x",
        "iv_level": "mean_iv - central_slope * mean_x + iv_curvature * (mean_x * mean_x - uu)",
        "rmse": "sqrt(greatest(yy - central_slope * uy - iv_curvature * uuy, 0))",
    }
    fitted_df = with_formulas(
        moments_df.filter(col("point_count") >= min_points), fit_formulas
    )
    return fitted_df.select(
        *EXPIRY_KEY, "point_count", "iv_level", "iv_slope", "iv_curvature", "rmse"
    )
