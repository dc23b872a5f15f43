"""Predefined queries with the signature ``query(spark, folder)`` over a folder of raw tables.

Report queries are lazy plans over the raw tables. Job queries replay the folder's load history
through a job in a temporary data lake and return its stored output. Each ``*_sql`` module is an
independent DuckDB SQL reference implementation of the corresponding module, used by the tests.
"""
