"""Structured Streaming jobs: the exactly-once fan-out writer and streaming counts."""
