"""Readers and writers for tables, topics, files and the catalog."""
