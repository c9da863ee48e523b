"""Structured Streaming jobs: curating landed files as they arrive."""
