"""General-purpose DataFrame operators that are resistant to key skew."""
