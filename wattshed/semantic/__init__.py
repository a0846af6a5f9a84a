"""Semantic layer over the gold table, serving structured requests and natural-language questions."""
