"""Readers and declared schemas for the shop database, landed files and the carrier API."""
