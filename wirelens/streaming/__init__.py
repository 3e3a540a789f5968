"""Structured Streaming jobs: the Bronze -> Silver -> Gold path as articles arrive."""
