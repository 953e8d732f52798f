"""Time-series features for readings and prepared datasets for charts."""
