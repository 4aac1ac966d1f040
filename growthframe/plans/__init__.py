"""Batch jobs that connect sources, operators and sinks. They take their paths as arguments."""
