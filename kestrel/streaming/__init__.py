"""Structured Streaming jobs: line ingest, word counts, the topic relay and streaming reports."""
