"""Pixel-, field- and country-level analysis of granules on the shared grid."""
