"""Sentinel values and severity codes used in the source feed."""

# Sentinel water level reported when a sensor fails to take a measurement.
ERROR_CODE = -99.0

# Lower levels are more severe. The highest level marks a warning that is no longer active.
MOST_SEVERE_LEVEL = 1
LEAST_SEVERE_LEVEL = 3
INACTIVE_LEVEL = 4
