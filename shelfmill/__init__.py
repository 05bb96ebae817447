"""Product-listing analytics on Spark: from fetched shop pages to price comparisons."""

__version__ = "0.1.0"
