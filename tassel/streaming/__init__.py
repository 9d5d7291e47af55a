"""Structured Streaming jobs. Restarting with the same output path resumes from the checkpoint."""
