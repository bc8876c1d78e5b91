"""Structured Streaming jobs: scoring households as they arrive and running word counts per author."""
