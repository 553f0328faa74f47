"""Models fitted to trade data: hedge ratios, forecasts, market regimes and anomaly detection."""
