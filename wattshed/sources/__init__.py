"""Readers and parsers for input tables and raw API replies."""
