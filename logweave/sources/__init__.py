"""Readers and writers: text files, legacy archives and parquet tables."""
