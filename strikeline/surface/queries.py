"""Volatility surface queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strikeline.sources.tables import Tables
from strikeline.surface import implied, smiles, term_structure


def atm_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the at-the-money volatility per expiry and the forward volatility between consecutive expiries."""
    return term_structure.atm_term_structure(Tables(spark, data_dir).smiles())


def constant_maturity_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily at-the-money volatility at 30, 60, 90, 180 and 360 days."""
    return term_structure.constant_maturity_vol(Tables(spark, data_dir).smiles())


def vol_surface_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily volatilities on a standard grid of moneyness and tenor."""
    return term_structure.vol_surface_grid(Tables(spark, data_dir).smiles())


def delta_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25-delta risk reversal and butterfly for each smile."""
    return smiles.delta_skew(Tables(spark, data_dir).smiles())


def fill_missing_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute implied volatility from the smile for closing quotes that were filtered out or left unsolved."""
    return smiles.fill_missing_iv(Tables(spark, data_dir).solved_closing())


def smile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted level, slope and curvature of each smile."""
    return smiles.smile_fit(Tables(spark, data_dir).smiles())


def implied_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward price and dividend yield implied by each expiry's calls and puts."""
    return implied.implied_forward(Tables(spark, data_dir).closing_analytics())


def box_spread_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interest rate implied by each expiry's box spreads."""
    return implied.box_spread_rate(Tables(spark, data_dir).closing())


def model_free_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model-free (variance swap) volatility for each expiry."""
    return implied.model_free_vol(Tables(spark, data_dir).smiles())


def volatility_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily 30-day volatility index, computed from model-free variances."""
    return implied.volatility_index(Tables(spark, data_dir).smiles())


def implied_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-implied probability distribution of the underlying price at each expiry."""
    return implied.implied_distribution(Tables(spark, data_dir).closing_analytics())
