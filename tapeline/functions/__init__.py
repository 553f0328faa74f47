"""Column expressions for timestamps, numbers, symbols, JSON values and display formatting."""
