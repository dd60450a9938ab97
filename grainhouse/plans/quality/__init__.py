"""Data quality checks to run on the raw sources before loading them."""
