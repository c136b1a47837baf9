"""Credit risk analytics on Spark: from raw payment transactions to customer risk scores."""

__version__ = "0.1.0"
