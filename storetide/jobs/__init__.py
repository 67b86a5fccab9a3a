"""Batch jobs. Each takes its input and a warehouse, and is safe to rerun after an interruption."""
