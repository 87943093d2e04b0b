"""Batch jobs that read inputs, compose operators and write outputs to the given paths."""
