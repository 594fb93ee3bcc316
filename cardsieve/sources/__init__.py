"""Readers and writers: JSON lines, zipped JSON lines, CSV caches and stage tables."""
