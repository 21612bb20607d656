"""Readers for the loaded tables and for raw CSV, GeoJSON and Excel deliveries."""
