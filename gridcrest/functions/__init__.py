"""Scalar expression helpers. They take and return Spark SQL expression strings, so they run in Spark's generated code."""
