"""Larder: a streaming Data Vault warehouse for restaurant orders, built on PySpark."""

__version__ = "0.1.0"
