"""Brute-force reference implementations that process one whole slide at a time, without Spark."""
