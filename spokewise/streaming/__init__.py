"""Incremental ingest of arriving trip lines with Structured Streaming."""
