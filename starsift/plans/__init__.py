"""Batch jobs that write to a warehouse. Each can be restarted after an interruption."""
