"""Deployable jobs that share one configuration and run individually or as an end-to-end pipeline."""
