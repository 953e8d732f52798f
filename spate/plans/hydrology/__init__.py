"""Spatial and temporal analyses of readings, stations, flood areas and warnings."""
