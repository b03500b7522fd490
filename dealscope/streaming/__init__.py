"""Structured Streaming jobs that recover from checkpoints without losing or duplicating rows."""
