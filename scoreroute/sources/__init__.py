"""Readers and writers: Parquet tables, raw JSON score lines, JSON Lines and payload documents."""
