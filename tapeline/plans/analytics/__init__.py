"""Market analytics for every symbol: candles, trends, risk, spreads and correlation."""
