"""Weekly purchase forecasting on Spark: predict which products each customer will buy next week."""

__version__ = "0.1.0"
