"""Fitted feature transforms, usable as stages of a ``pyspark.ml.Pipeline``."""
