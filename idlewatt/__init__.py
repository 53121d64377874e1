"""Spark pipeline that loads daily power plant outages from a paginated feed into a star schema."""

__version__ = "0.1.0"
