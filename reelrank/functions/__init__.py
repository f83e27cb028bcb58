"""Column expressions and NumPy helpers for Arrow UDFs."""
