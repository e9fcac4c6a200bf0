"""Structured Streaming jobs that keep cleaned tables and reports current as feeds arrive."""
