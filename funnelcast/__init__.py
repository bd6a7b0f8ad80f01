"""Behavioural features and purchase-propensity scores from app event logs, built on Spark."""

__version__ = "0.1.0"
