"""Readers for the raw feed, zone polygons, corrections and the stored table."""
