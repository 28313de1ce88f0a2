"""Option-chain analytics on Apache Spark: from raw quotes to implied volatility, risk and surfaces."""
