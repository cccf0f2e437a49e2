"""Analysis of individual readings: summaries by road class and location, incidents and outages."""
