"""Batch jobs that transform raw samples into the published event report."""
