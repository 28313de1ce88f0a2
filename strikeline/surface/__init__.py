"""Daily volatility surfaces per symbol, and other option-implied measures."""
