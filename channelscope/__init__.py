"""Find the best sales channel for each city and week using Spark."""

__version__ = "0.1.0"
