"""Spate: a PySpark lakehouse for river-level telemetry and flood warnings."""

__version__ = "0.1.0"
