"""Time-series queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strikeline.history import backtests, peers, pnl, straddles, volatility
from strikeline.operators.closing import compute_daily_spots, with_spot
from strikeline.sources.tables import Tables
from strikeline.surface.term_structure import constant_maturity_vol, compute_daily_vols


def realized_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each underlying's daily price, return and trailing realised volatility."""
    return volatility.realized_vol(
        compute_daily_spots(Tables(spark, data_dir).closing())
    )


def vol_risk_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's 30-day implied volatility with subsequent realised volatility."""
    return volatility.vol_risk_premium(
        compute_daily_vols(Tables(spark, data_dir).solved_closing(), terms=[30])
    )


def iv_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's 30-day implied volatility against its trailing year."""
    return volatility.iv_rank(
        constant_maturity_vol(Tables(spark, data_dir).smiles(), terms=[30])
    )


def vol_correlation_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top five peers by correlation of implied volatility changes."""
    return peers.vol_correlation_peers(
        constant_maturity_vol(Tables(spark, data_dir).smiles(), terms=[30])
    )


def pnl_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each contract's close-to-close P&L to its Greeks."""
    return pnl.pnl_explain(Tables(spark, data_dir).closing_analytics())


def delta_hedged_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's P&L and maximum drawdown under a daily delta hedge."""
    return pnl.delta_hedged_pnl(Tables(spark, data_dir).closing_analytics())


def straddle_roll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest selling each symbol's front straddle and rolling it at each expiry."""
    return straddles.straddle_roll_history(with_spot(Tables(spark, data_dir).closing()))


def exit_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest selling 25-delta options every day and holding each until its profit target, stop loss or expiry."""
    return backtests.exit_rule_backtest(Tables(spark, data_dir).solved_closing())


def vol_signal_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute straddle returns for daily quintile portfolios sorted by implied minus realised volatility."""
    return backtests.vol_signal_portfolios(Tables(spark, data_dir).solved_closing())
