"""Data quality checks: feed validation, row count audits, and price anomaly and arbitrage detection."""
