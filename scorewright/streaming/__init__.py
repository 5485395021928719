"""Incremental (Structured Streaming) versions of the peer pipeline."""
