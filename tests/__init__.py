"""Library test suite. All users, readings and uploads are synthetic."""
