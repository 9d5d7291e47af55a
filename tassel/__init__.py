"""Spark jobs that explain and predict whether students graduate, stay enrolled or drop out."""

__version__ = "0.1.0"
