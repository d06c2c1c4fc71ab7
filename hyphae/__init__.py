"""Spark data pipelines for classifying fungi as edible or poisonous."""

__version__ = "0.1.0"
