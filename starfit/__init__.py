"""Rating prediction on Spark: regularised additive effects, user and item clustering, and supporting jobs."""

__version__ = "0.2.0"
