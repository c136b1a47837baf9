"""Histogram-based random forests and gradient-boosted trees for large training sets."""
