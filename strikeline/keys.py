"""Grouping keys for option data, from the coarsest grain to the finest."""

SYMBOL_DAY_KEY = ("symbol", "trade_dt")
EXPIRY_KEY = (*SYMBOL_DAY_KEY, "exp_dt")
CHAIN_KEY = (*EXPIRY_KEY, "opt_type")
CONTRACT_DAY_KEY = (*CHAIN_KEY, "strike")
# Quotes with a null option type form their own chain, so chain joins use null-safe equality on these columns.
NULLABLE_CHAIN_COLUMNS = ("opt_type",)

CONTRACT_KEY = ("symbol", "exp_dt", "opt_type", "strike")
BOOK_DAY_KEY = ("book_id", "as_of")
