"""Test helpers: result comparison, synthetic data and brute-force reference implementations."""
