"""Analysis of the current road network: junctions, routes, critical links and zones."""
