"""Parse uploaded CSV files into typed readings, recording a reason for every rejected line."""
