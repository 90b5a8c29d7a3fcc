"""A star-schema warehouse for a music app's listening logs, built with PySpark."""

__version__ = "0.2.0"
