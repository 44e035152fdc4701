"""Column expressions for text, numbers, periods, facts, prices and paths."""
