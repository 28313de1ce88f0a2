"""Calibration and machine learning queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strikeline.models import calibration, forecasts, patterns
from strikeline.sources.tables import Tables
from strikeline.surface.term_structure import constant_maturity_vol


def svi_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-parameter SVI total-variance curve to each smile."""
    return calibration.svi_calibration(Tables(spark, data_dir).smiles())


def arbitrage_free_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one smooth surface per symbol and day, free of butterfly and calendar arbitrage."""
    return calibration.arbitrage_free_surface(Tables(spark, data_dir).smiles())


def monotone_price_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimally adjust each chain's closing prices to make them monotonic in strike."""
    return calibration.monotone_price_repair(Tables(spark, data_dir).closing())


def smile_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of daily smile changes."""
    return patterns.smile_factors(Tables(spark, data_dir).smiles())


def vol_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-days into four volatility regimes."""
    return patterns.vol_regimes(
        constant_maturity_vol(Tables(spark, data_dir).smiles(), terms=(30, 90))
    )


def vol_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next 30-day implied volatility over the holdout period."""
    return forecasts.vol_forecast(
        constant_maturity_vol(Tables(spark, data_dir).smiles(), terms=(30, 90))
    )


def expiry_itm_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each solved quote's calibrated probability of expiring in the money."""
    return forecasts.expiry_itm_model(Tables(spark, data_dir).solved_closing())


def spread_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bid-ask spreads for closing quotes in the holdout period."""
    extra_cols = ("dealer", "bid", "ask", "volume", "open_int")
    return forecasts.spread_cost_model(Tables(spark, data_dir).closing(extra_cols))
