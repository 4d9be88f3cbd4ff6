"""Scalar helper functions that build Spark SQL expressions."""
