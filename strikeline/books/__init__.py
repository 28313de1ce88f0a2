"""Valuation and risk analytics for trading-book positions."""
