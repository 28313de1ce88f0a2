"""Row-level validation of raw quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strikeline.functions.parsing import compact_date, number
from strikeline.operators.frames import prevent_filter_pushdown, require_columns
from strikeline.operators.quotes import QUOTE_FIELDS

# Maps each rejection reason to the condition that triggers it. A leading underscore marks a parsed column.
VALIDATION_RULES = {
    "no_symbol": "symbol IS NULL",
    "bad_trade_dt": "_trade_dt IS NULL",
    "bad_exp_dt": "_exp_dt IS NULL",
    "expired": "_exp_dt <= _trade_dt",
    "bad_type": "opt_type IS NULL OR opt_type NOT IN ('C', 'P')",
    "bad_undly_price": "_undly_price IS NULL OR _undly_price <= 0",
    "bad_strike": "_strike IS NULL OR _strike <= 0",
    "bad_mid": "_mid IS NULL OR _mid < 0",
    "zero_mid": "_mid = 0",
}


def with_rejection_reasons(raw_quotes: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the rules each raw quote fails. Empty for valid quotes."""
    require_columns(raw_quotes, QUOTE_FIELDS, "the quotes")
    parsed_columns = {f"_{name}": compact_date(name) for name in ("trade_dt", "exp_dt")}
    parsed_columns |= {
        f"_{name}": number(name) for name in ("undly_price", "strike", "mid")
    }
    checks_sql = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in VALIDATION_RULES.items()
    )
    validated_df = raw_quotes.withColumns(parsed_columns).withColumn(
        "reasons", expr(f"concat_ws(',', {checks_sql})")
    )
    return prevent_filter_pushdown(validated_df.drop(*parsed_columns), "reasons")


def quarantine_quotes(
    raw_quotes: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    append: bool = False,
) -> DataFrame:
    """Split raw quotes, unchanged, into accepted and quarantine tables, and return the stored quarantine table."""
    validated_df = with_rejection_reasons(raw_quotes)
    mode = "append" if append else "errorifexists"
    validated_df.filter("reasons = ''").drop("reasons").write.mode(mode).parquet(
        accepted_path
    )
    validated_df.filter("reasons <> ''").write.mode(mode).parquet(quarantine_path)
    return raw_quotes.sparkSession.read.schema(validated_df.schema).parquet(
        quarantine_path
    )
