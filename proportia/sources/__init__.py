"""Readers and writers for tables with declared schemas, CSV files, images and job outputs."""
