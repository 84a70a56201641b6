"""Compute kernels that run inside a Spark task on one bounded block of data."""
