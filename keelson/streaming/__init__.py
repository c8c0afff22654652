"""Structured Streaming jobs and incremental loaders that keep tables current."""
