"""Structured Streaming jobs: the same operators as batch, kept current as data arrives."""
