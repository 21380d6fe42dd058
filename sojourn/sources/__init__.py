"""Readers and writers for documents, stored tables, relational databases and synthetic data."""
