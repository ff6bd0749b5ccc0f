"""Structured Streaming jobs that incrementally update tables from responses, captures and movements."""
