"""Structured Streaming jobs that incrementally update tables as changes land in the lake."""
