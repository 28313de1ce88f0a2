"""Market-wide queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strikeline.market import activity, estimates, open_interest, screens
from strikeline.operators.chains import prepare_quotes
from strikeline.operators.closing import with_spot
from strikeline.operators.valuation import with_implied_vol
from strikeline.sources.tables import Tables


def decay_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 traded calls and top 20 traded puts by time decay relative to price."""
    return screens.decay_screen(Tables(spark, data_dir).smiles(carry=("volume", "bid")))


def credit_spread_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's top three vertical spreads by ratio of credit to maximum loss."""
    return screens.credit_spread_screen(
        with_spot(Tables(spark, data_dir).closing(carry=("bid", "ask")))
    )


def exposure_by_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta, gamma, vanna and charm exposure of open interest across each symbol's strikes."""
    return open_interest.exposure_by_strike(
        Tables(spark, data_dir).closing_analytics(carry=["open_int"])
    )


def gamma_flip_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the underlying price at which each symbol's net gamma exposure changes sign."""
    return open_interest.gamma_flip_level(
        Tables(spark, data_dir).closing_analytics(carry=["open_int"])
    )


def max_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the settlement price that minimises the payout on each expiry's open interest."""
    return open_interest.max_pain(
        with_spot(Tables(spark, data_dir).closing(carry=["open_int"]))
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily volume, open interest, premium and put-call ratio by expiry, symbol and market."""
    return activity.activity_rollup(
        Tables(spark, data_dir).closing(carry=("volume", "open_int"))
    )


def liquidity_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and upper-tail bid-ask spreads by symbol, month, term and moneyness."""
    return activity.liquidity_by_bucket(Tables(spark, data_dir).quotes())


def best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's best closing bid and ask across dealers, flagging locked and crossed markets."""
    return activity.best_bid_offer(Tables(spark, data_dir).quotes())


def approx_iv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate implied volatility quantiles per symbol and term, and for the whole market."""
    return estimates.approx_iv_quantiles(
        with_implied_vol(prepare_quotes(*Tables(spark, data_dir).market()))
    )


def approx_listed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct counts of quoted contracts."""
    return estimates.approx_listed_contracts(Tables(spark, data_dir).quotes())
