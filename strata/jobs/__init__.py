"""Restartable batch jobs, one for each stage from the sources to the warehouse."""
