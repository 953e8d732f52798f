"""MLlib models for water levels and flood warnings, with run tracking and model releases."""
