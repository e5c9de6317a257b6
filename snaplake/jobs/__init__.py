"""Batch jobs. Each reads from and writes to a lake, and is safe to rerun after an interruption."""
