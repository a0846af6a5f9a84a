"""Helpers shared by all layers: time arithmetic, exact sums, grid business rules and scalable joins."""
