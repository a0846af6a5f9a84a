"""Batch jobs that modify a lake: setup, loaders, merges and refreshes."""
