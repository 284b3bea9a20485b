"""Readers and writers: Parquet tables, CSV exports and reports, JSON documents and text word lists."""
