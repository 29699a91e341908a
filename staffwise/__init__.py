"""Cleaning, profiling and reporting of workforce records on Apache Spark."""

__version__ = "0.1.0"
