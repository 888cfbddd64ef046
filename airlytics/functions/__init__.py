"""Column expressions: AQI curves and bands, zones, calendar features, rounding."""
