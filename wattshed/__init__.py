"""Hourly electricity and weather analytics on Spark, from landed JSON to a semantic model."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
