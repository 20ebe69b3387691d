"""Declared schemas, table readers and the run workspace."""
