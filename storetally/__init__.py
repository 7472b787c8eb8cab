"""Multi-tenant e-commerce traffic and conversion analytics on Spark."""

__version__ = "0.1.0"
