"""Readers and writers: Parquet tables, landing-zone lines, broker messages."""
