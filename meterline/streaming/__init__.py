"""Structured Streaming loads and running figures over arriving trip files."""
