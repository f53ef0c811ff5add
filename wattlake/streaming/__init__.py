"""Incremental ingestion of the certificate feed with Structured Streaming."""
