"""Structured Streaming jobs: product totals and the two word counts."""
