"""Customer-retention analytics on Spark: profile, prepare, audit, train, explain and score."""

__version__ = "0.1.0"
