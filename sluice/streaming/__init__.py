"""Streaming jobs and repeatable batch merges."""
