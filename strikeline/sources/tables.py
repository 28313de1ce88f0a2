"""Input tables of a data folder, each stored as one Parquet file or directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strikeline.operators import closing
from strikeline.operators.market_data import parse_dividends, parse_rates
from strikeline.operators.quotes import parse_quotes


@dataclass(frozen=True)
class Tables:
    """Lazy access to the raw tables in ``folder`` and the derived views that most queries start from."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def quotes(self) -> DataFrame:
        return parse_quotes(self.raw("option_quotes"))

    def rates(self) -> DataFrame:
        return parse_rates(self.raw("rate_curve"))

    def dividends(self) -> DataFrame:
        return parse_dividends(self.raw("dividend_yields"))

    def positions(self) -> DataFrame:
        return self.raw("option_positions")

    def market(
        self, raw_quotes: bool = False
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return typed quotes, rates and dividends. Jobs that filter on trade date scan less with ``raw_quotes``."""
        return (
            self.raw("option_quotes") if raw_quotes else self.quotes(),
            self.rates(),
            self.dividends(),
        )

    def closing(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return the daily closing quote for each contract."""
        return closing.closing_quotes(self.quotes(), carry)

    def solved_closing(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return all closing quotes, with implied volatility where it can be solved."""
        return closing.solve_closing_quotes(*self.market(), carry)

    def closing_analytics(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return the closing quotes that have an implied volatility."""
        return closing.closing_analytics(self.solved_closing(carry))

    def smiles(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return the out-of-the-money closing quotes that have an implied volatility."""
        return closing.smile_points(self.solved_closing(carry))
