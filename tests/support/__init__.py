"""Shared test helpers: DataFrame builders, comparisons and brute-force reference implementations."""
