"""Demand forecasting and production planning for new fashion products, built on PySpark."""

__version__ = "0.1.0"
