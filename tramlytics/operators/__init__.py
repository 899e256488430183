"""User-level operators. Each takes a Tables bundle and returns a DataFrame."""
