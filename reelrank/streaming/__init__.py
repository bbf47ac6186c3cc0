"""Structured Streaming jobs: rating feed, rating files and recommendation requests."""
