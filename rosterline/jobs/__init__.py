"""Batch jobs. Each takes its inputs and paths as arguments, writes its output, and reports the result."""
