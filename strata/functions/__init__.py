"""Column expression builders.

These take and return Spark SQL strings for use in ``selectExpr``, ``where`` and ``expr``. A wide
projection built this way needs only a few JVM calls rather than several per operator.
"""
