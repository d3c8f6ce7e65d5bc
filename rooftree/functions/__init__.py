"""Column expressions for parsing, feature engineering, form decoding and error metrics."""
