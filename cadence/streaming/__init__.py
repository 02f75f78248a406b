"""Incremental processing of landing files as they arrive, with Structured Streaming."""
