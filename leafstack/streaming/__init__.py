"""Structured Streaming jobs. Each one can be stopped and resumed on the same output folder."""
