"""Spatial operators over DataFrames: filters, grid joins, hulls, pairs and rectangle unions."""
