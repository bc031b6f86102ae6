"""Helpers that build test data and compare results."""
