"""Batch jobs that chain operators, then persist and export the results."""
