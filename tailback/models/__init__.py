"""Models built on the feature table: delay regression, ten-minute forecasts and road clustering."""
