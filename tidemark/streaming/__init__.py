"""Structured Streaming jobs: the same operators, run per micro-batch with checkpoints."""
