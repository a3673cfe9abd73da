"""Zonal analytics on Spark.

Turns classified raster pixels into located points, assigns the points to
zone polygons with a grid-indexed point-in-polygon join, summarises class
counts, shares, mean and dominant class per zone, loads a folder of delimited
outcome exports into clean tables, and relates the zone summaries to the
outcomes with weighted least squares, correlations and distributions.

Every operator is a plain ``DataFrame -> DataFrame`` function; the modules in
``zonal.plans`` compose them into jobs over a folder of Parquet tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
