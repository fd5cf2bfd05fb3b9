"""Column expressions used by the operators: casts, symbols, spreads, scores, time."""
