"""Load, validate and analyse cab trip records with Spark."""

__version__ = "0.1.0"
