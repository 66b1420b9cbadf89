"""A star-schema warehouse for Brazilian credit-card statements, built on Spark."""

__version__ = "0.1.0"
