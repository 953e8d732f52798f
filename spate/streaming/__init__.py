"""Structured Streaming jobs. Their results do not depend on arrival order, batch boundaries or restarts."""
