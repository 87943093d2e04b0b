"""Ballast: prepare, train, evaluate, serve and monitor binary classifiers on Spark."""

__version__ = "0.1.0"
