"""Scalar column expressions of the route-sales model."""
