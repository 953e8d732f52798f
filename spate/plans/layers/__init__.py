"""Medallion pipeline from raw responses through the bronze, silver and gold layers to the serving tables."""
