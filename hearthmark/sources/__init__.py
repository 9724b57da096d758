"""Readers and writers for tables, CSV deliveries, training histories and job outputs."""
