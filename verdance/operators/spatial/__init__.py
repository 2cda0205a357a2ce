"""Geometries, map projections and spatial joins."""
