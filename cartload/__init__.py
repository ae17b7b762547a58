"""Cartload: load, validate, model and analyse a retailer's relational data with Spark."""

__version__ = "0.1.0"
