"""Readers and writers for datasets, stored tables, page snapshots, staging files and extracts."""
