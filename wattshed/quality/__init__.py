"""Data-quality checks and repairs: metrics, keys, coverage, freshness and audits."""
