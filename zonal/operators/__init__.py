"""DataFrame -> DataFrame operators of the zonal study."""
