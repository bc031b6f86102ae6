"""Batch jobs that update a store or write extracts. All jobs are safe to rerun."""
