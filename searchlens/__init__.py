"""Search-interest analytics on Spark: from landed responses to clean tables, rankings and demand signals."""

__version__ = "0.1.0"
