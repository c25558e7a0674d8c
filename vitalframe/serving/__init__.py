"""Serving layer for the read API and dashboard, computed in batch for all users."""
