"""Structured Streaming versions of page-view processing."""
