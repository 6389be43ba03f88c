"""Batch jobs that write their results to an output folder. Each is safe to rerun after an interruption."""
