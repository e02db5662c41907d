"""Feedloom: load, reconcile and analyse a shop's customer feedback on Spark."""

__version__ = "0.1.0"
