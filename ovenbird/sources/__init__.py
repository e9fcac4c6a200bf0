"""Schemas, table readers and storage of stages and the ratings table."""
