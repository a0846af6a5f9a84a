"""Analyses of the hourly tables: balance, load, generation mix and the effect of weather."""
