"""Batch jobs that write their results to fixed paths within an output directory."""
