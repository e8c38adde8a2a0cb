"""Replicate manufacturing ERP data from a data lake and derive planning tables with Spark."""

__version__ = "0.1.0"
