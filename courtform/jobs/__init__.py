"""Batch jobs that persist their results and can be rerun after an interruption."""
