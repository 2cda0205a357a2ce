"""Slow, simple reference implementations for the tests, using independent algorithms and no Spark."""
