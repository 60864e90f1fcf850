"""Structured Streaming variants of the batch jobs: incremental landing, book repair and lifecycle."""
