"""Readers for the input tables and writers for partitioned outputs."""
