"""Customer-retention analytics on Spark: features, churn models, segments and reports."""

__version__ = "0.1.0"
