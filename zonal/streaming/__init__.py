"""Structured Streaming jobs: pixel strips and export files as they arrive."""
