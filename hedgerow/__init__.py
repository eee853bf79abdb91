"""Postcode lookups and boundary crosswalks on Apache Spark."""

__version__ = "0.1.0"
