"""Rent prediction and causal analysis for property listings on Apache Spark."""

__version__ = "0.3.0"
