"""A Spark warehouse for revised economic time series and the business-cycle signals derived from them."""

__version__ = "0.1.0"
