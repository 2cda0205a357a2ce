"""Operators for scene indexes, the catalogue, manifests and object store listings."""
