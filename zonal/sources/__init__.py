"""Readers for the study's input tables."""

from zonal.sources.tables import (
    read_exports,
    read_raster_files,
    read_raster_pixels,
    read_zones,
    table_path,
)

__all__ = ["read_exports", "read_raster_files", "read_raster_pixels", "read_zones", "table_path"]
