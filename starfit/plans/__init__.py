"""Batch jobs that compose operators and publish their results to an output folder."""
