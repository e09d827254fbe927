"""Spark jobs that clean food-product exports, cluster the products by nutrition and log every run."""

__version__ = "0.1.0"
