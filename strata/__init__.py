"""Incrementally update a marketplace lakehouse from changing sources with PySpark."""

__version__ = "0.1.0"
