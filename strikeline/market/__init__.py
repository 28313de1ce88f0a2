"""Market-wide analytics: trade screens, open interest, activity and liquidity."""
