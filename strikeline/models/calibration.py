"""Independent curve calibration for each smile, chain or surface.

Spark groups the closing quotes by smile or chain, or the smile summaries by surface, and fits the groups
in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    ntile,
    sort_array,
    sqrt,
)

from strikeline.kernels.arrow import apply_array_kernel
from strikeline.kernels.isotonic import nearest_rising
from strikeline.kernels.ssvi import fit_ssvi
from strikeline.kernels.svi import fit_svi
from strikeline.keys import CHAIN_KEY, EXPIRY_KEY, SYMBOL_DAY_KEY
from strikeline.operators.frames import prevent_filter_pushdown
from strikeline.operators.strikes import with_total_variance
from strikeline.workspace import materialize

NODES_PER_SMILE = 64

_SVI_FIT_SCHEMA = "struct<svi_a double, svi_b double, svi_rho double, svi_m double, svi_sigma double, rmse double>"
_SURFACE_FIT_SCHEMA = "struct<slice array<struct<atm_var double, rho double, psi double>>, converged boolean, node_rmse double>"


def svi_calibration(smiles: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit the five-parameter SVI curve to the total variances of each smile by least squares."""
    points = (
        with_total_variance(smiles)
        .groupBy(*EXPIRY_KEY)
        .agg(
            count("*").alias("point_count"),
            expr("sort_array(collect_list(struct(k, total_var)))").alias("points"),
        )
    )
    fit = apply_array_kernel(fit_svi, col("points"), _SVI_FIT_SCHEMA)
    fitted = points.filter(col("point_count") >= min_points).withColumn("fit", fit)
    return prevent_filter_pushdown(fitted, "fit").select(
        *EXPIRY_KEY, "point_count", "fit.*"
    )


def arbitrage_free_surface(smiles: DataFrame) -> DataFrame:
    """Fit one SSVI surface per symbol and day, free of butterfly and calendar arbitrage at every strike.

    Returns one row per smile point, with its market ``iv``, the surface's ``fitted_iv`` and its expiry's
    ``atm_var``, ``rho`` and ``psi`` parameters, which ``surface_variance`` uses to evaluate any other strike.
    ``converged`` applies to the whole surface, and ``fit_rmse`` is the root mean square of ``fitted_iv - iv``
    over all its points.

    Each smile is reduced to at most ``NODES_PER_SMILE`` buckets of adjacent strikes, each represented by its median
    and weighted by its row count. Every quote contributes, while the fit size depends only on the number of expiries.
    """
    points = materialize(
        with_total_variance(smiles).select(
            "quote_id", *CHAIN_KEY, "strike", "dte", "k", "iv"
        )
    )
    bucketed = points.withColumn(
        "node",
        ntile(NODES_PER_SMILE).over(Window.partitionBy(*EXPIRY_KEY).orderBy("strike")),
    )
    node_expr = "struct(max(dte) / 365 AS years, median(k) AS k, median(iv) AS iv, double(count(*)) AS weight) AS summary"
    daily_nodes = (
        bucketed.groupBy(*EXPIRY_KEY, "node")
        .agg(expr(node_expr))
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            sort_array(collect_list("summary")).alias("nodes"),
            sort_array(collect_set("exp_dt")).alias("exp_dt"),
        )
    )
    surfaces = prevent_filter_pushdown(
        daily_nodes.withColumn(
            "fit", apply_array_kernel(fit_ssvi, col("nodes"), _SURFACE_FIT_SCHEMA)
        ),
        "fit",
    )
    slices = surfaces.select(*EXPIRY_KEY, "fit.*").selectExpr(
        *SYMBOL_DAY_KEY, "converged", "inline(arrays_zip(exp_dt, slice))"
    )
    slices = materialize(slices.select(*EXPIRY_KEY, "slice.*", "converged"))
    fitted_iv = sqrt(surface_variance("k") * 365 / col("dte"))
    fit_rmse = sqrt(avg((fitted_iv - col("iv")) ** 2)).alias("fit_rmse")
    fit_errors = (
        points.join(slices, list(EXPIRY_KEY)).groupBy(*SYMBOL_DAY_KEY).agg(fit_rmse)
    )
    fitted = points.join(
        slices.join(fit_errors, list(SYMBOL_DAY_KEY)), list(EXPIRY_KEY)
    ).select(
        "quote_id",
        *CHAIN_KEY,
        "strike",
        "dte",
        "k",
        "atm_var",
        "rho",
        "psi",
        "converged",
        "fit_rmse",
        "iv",
    )
    return fitted.withColumn("fitted_iv", fitted_iv)


def surface_variance(k: str) -> Column:
    """Return a fitted expiry's total variance at log-moneyness ``k``, a SQL expression for ln(strike / forward)."""
    skew = f"psi * ({k})"
    return expr(
        f"(atm_var + rho * {skew} + sqrt({skew} * ({skew} + 2 * rho * atm_var) + atm_var * atm_var)) / 2"
    )


def monotone_price_repair(closing: DataFrame) -> DataFrame:
    """Apply isotonic regression to each chain's mids: non-increasing in strike for calls, non-decreasing for puts."""
    sortable_quote = expr(
        "struct(IF(opt_type = 'C', -strike, strike) AS place, quote_id, strike, mid)"
    )
    sorted_quotes = sort_array(collect_list(sortable_quote))
    chains = (
        closing.repartition(*CHAIN_KEY)
        .groupBy(*CHAIN_KEY)
        .agg(sorted_quotes.alias("quote"))
    )
    isotonic_mids = apply_array_kernel(
        nearest_rising, arrays_zip("quote.mid"), "array<double>"
    )
    repaired = chains.withColumn("repaired_mid", isotonic_mids)
    return repaired.selectExpr(
        *CHAIN_KEY, "inline(arrays_zip(quote, repaired_mid))"
    ).selectExpr(
        "quote.quote_id",
        *CHAIN_KEY,
        "quote.strike",
        "quote.mid",
        "repaired_mid",
        "abs(repaired_mid - quote.mid) > 0.000001D AS adjusted",
    )
