"""Batch jobs that update or query the warehouse."""
