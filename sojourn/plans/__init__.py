"""Batch jobs for replication, data marts and replica maintenance."""
