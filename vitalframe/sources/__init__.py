"""Readers for the input tables, and writers that persist results to shared storage."""
