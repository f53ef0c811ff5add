"""Readers and writers: CSV, JSON, Parquet, landed API pages and JDBC."""
