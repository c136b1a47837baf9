"""Classifiers, model validation, and stores for model serving."""
