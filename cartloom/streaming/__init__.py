"""Structured Streaming jobs that incrementally update the warehouse as data arrives."""
