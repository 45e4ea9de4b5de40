"""Warehouse analytics: data quality, SCD2 histories, fraud patterns, graph analysis and sketches."""
