"""Propensity scoring and campaign audiences for direct marketing, on Spark."""

__version__ = "0.1.0"
