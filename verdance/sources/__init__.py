"""Readers and writers: tables, indexes, manifests, object stores, metadata files and GeoTIFF."""
