"""Scans, sources and sinks: parquet tables, text lines, topic records and keyed sinks."""
