"""Structured Streaming jobs. Each takes its input, output and checkpoint (``progress``) locations as arguments."""
