"""Structured Streaming jobs that keep a lake up to date as files arrive."""
