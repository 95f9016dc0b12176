"""Batch jobs that write to a store. Each job is idempotent and commits all of its tables atomically."""
