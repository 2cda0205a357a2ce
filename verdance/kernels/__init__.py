"""Helpers that run inside Spark tasks on a single geometry or bounded-size block."""
