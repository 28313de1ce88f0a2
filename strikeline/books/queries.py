"""Trading-book queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strikeline.books import hedging, positions, risk, rollforward, scenarios
from strikeline.keys import BOOK_DAY_KEY
from strikeline.operators.closing import closing_quotes, compute_daily_spots
from strikeline.operators.quotes import filter_by_trade_dates, parse_quotes
from strikeline.sources.parquet import collect_distinct_dates
from strikeline.sources.tables import Tables


def position_greeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's value and Greeks at the desk's marks."""
    lot_cols = ("position_id", *BOOK_DAY_KEY, "symbol", "dte", "vol", "valid")
    return _load_valued_positions(spark, data_dir).select(
        *lot_cols, *positions.POSITION_MEASURES
    )


def book_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily value and risk to the book-symbol, book and firm levels."""
    return risk.book_risk_rollup(_load_valued_positions(spark, data_dir))


def vega_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each book's vega to standard tenors."""
    return risk.vega_ladder(_load_valued_positions(spark, data_dir))


def stress_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each book under a grid of spot and volatility shocks."""
    return scenarios.stress_grid(_load_valued_positions(spark, data_dir))


def historical_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's daily 95% value at risk and expected shortfall."""
    return scenarios.historical_var(
        _load_valued_positions(spark, data_dir),
        compute_daily_spots(Tables(spark, data_dir).closing()),
    )


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each book's value at risk against the loss from each symbol's next price move."""
    return scenarios.var_backtest(
        _load_valued_positions(spark, data_dir),
        compute_daily_spots(Tables(spark, data_dir).closing()),
    )


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each position's model value with its contract's latest market price."""
    tables = Tables(spark, data_dir)
    return positions.mark_to_market(tables.positions(), tables.closing())


def mark_vol_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each position's marked volatility with the market smile and report the valuation impact."""
    tables = Tables(spark, data_dir)
    return positions.mark_vol_check(tables.positions(), tables.smiles())


def expiry_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cash settlement of expiring positions."""
    tables = Tables(spark, data_dir)
    expiring = positions.filter_expiring_lots(tables.positions())
    quotes = filter_by_trade_dates(
        tables.raw("option_quotes"), collect_distinct_dates(expiring, "as_of")
    )
    return positions.expiry_settlement(
        expiring, compute_daily_spots(closing_quotes(parse_quotes(quotes)))
    )


def book_value_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each book's change in value between snapshots to market P&L and changes in holdings."""
    return rollforward.book_value_rollforward(_load_valued_positions(spark, data_dir))


def book_hedge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the call and share orders that neutralize each book's gamma, vega and delta per symbol."""
    return hedging.book_hedge_orders(
        _load_valued_positions(spark, data_dir), Tables(spark, data_dir).smiles()
    )


def _load_valued_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.value_positions(Tables(spark, data_dir).positions())
