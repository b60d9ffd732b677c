"""Readers and writers: change logs, CSV extracts, keyed tables, lake tables."""
