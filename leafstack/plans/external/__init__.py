"""Jobs for external data sources: weather, power grids, air quality and markets."""
