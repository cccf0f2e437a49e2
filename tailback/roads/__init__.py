"""Geometry topic processing: road shapes, the coordinate graph and spatial matching."""
