"""Road-traffic analytics on Spark: from polled flow messages to features, graphs and forecasts."""

__version__ = "0.1.0"
