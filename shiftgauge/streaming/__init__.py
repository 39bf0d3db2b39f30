"""Structured Streaming jobs that incrementally update the study's tables as new data arrives."""
