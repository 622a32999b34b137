"""Structured Streaming jobs: continuously maintained weights and partner versions."""
