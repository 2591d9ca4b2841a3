"""Readers and writers: Parquet tables, DXF drawings, GeoPackages and sinks."""
