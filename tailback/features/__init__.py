"""Computation, maintenance and historical analysis of the 10-minute feature table."""
