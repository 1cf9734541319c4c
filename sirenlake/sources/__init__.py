"""Readers and writers: CSV call feeds, JSON-lines posts, Parquet archives."""
