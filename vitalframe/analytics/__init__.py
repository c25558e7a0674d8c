"""Analyses of the data behind the alerts: episodes, per-user baselines and population statistics."""
