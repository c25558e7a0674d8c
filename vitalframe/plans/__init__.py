"""End-to-end batch jobs that compose the transformations and write the results."""
