"""Column expressions for UTC calendar arithmetic, OHLCV validation, text parsing and file naming."""
